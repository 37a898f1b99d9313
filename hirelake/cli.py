"""Run hirelake's jobs and queries from the command line."""

import argparse
import json
import pkgutil
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hirelake.analytics import dashboard, demand
from hirelake.collection import board104
from hirelake.collection.parsing import LIMIT_PER_KEYWORD
from hirelake.collection.runs import BOARDS
from hirelake.functions.roles import FOCUS_ROLE
from hirelake.jobs import collect, cycle, intake, merge, refresh, serve, tags
from hirelake.operators import validation
from hirelake.operators.taxonomy import Rules
from hirelake.plans.catalog import QUERIES
from hirelake.plans.corpus import Corpus
from hirelake.session import build_session
from hirelake.sources import event_log, posting_files
from hirelake.sources.dictionary import Dictionary
from hirelake.sources.dictionary_files import import_dictionary
from hirelake.sources.url_files import import_url_list
from hirelake.storage import files
from hirelake.storage.lake import open_lake
from hirelake.storage.marts import DEFAULT_DATABASE, MartStore
from hirelake.streaming import landing, marts, sightings
from hirelake.streaming.runner import LogStream
from hirelake.vocabulary import resolvers

_OPTIONS = {
    "--input": {"required": True, "help": "JSON file or folder of raw postings"},
    "--layout": {
        "choices": posting_files.LAYOUTS,
        "default": "auto",
        "help": "form of the JSON",
    },
    "--data": {"required": True, "help": "folder of input tables"},
    "--dictionary": {"required": True, "help": "folder of dictionary tables"},
    "--context-window": {
        "type": int,
        "default": Rules.context_window,
        "help": "reach of a cue",
    },
    "--score-floor": {
        "type": float,
        "default": Rules.score_floor,
        "help": "least winning score",
    },
    "--output": {"required": True, "help": "folder for the job's tables"},
    "--database": {
        "default": DEFAULT_DATABASE,
        "help": "catalog database for the serving tables",
    },
    "--log": {"required": True, "help": "the event log"},
    "--snapshot": {
        "required": True,
        "help": "folder for the snapshot of the last collection",
    },
    "--source": {
        "choices": BOARDS,
        "action": "append",
        "help": "board to collect; default all",
    },
    "--keyword": {
        "action": "append",
        "help": "search to follow; repeatable; default all",
    },
    "--merged-log": {
        "action": "append",
        "default": [],
        "help": "log that was merged; repeatable",
    },
    "--built-from": {
        "help": "JSON file or folder that the lake was last refreshed from"
    },
    "--cache": {
        "required": True,
        "help": "Parquet table of answers, which the job appends to",
    },
    "--model": {
        "help": "MODULE:FUNCTION from prompt to reply; default: match near-misses"
    },
    "--retry": {
        "action": "store_true",
        "help": "ask again where the resolver failed before",
    },
    "--only-role": {"help": "id of the one role to show; default all"},
    "--limit": {
        "type": int,
        "default": LIMIT_PER_KEYWORD,
        "help": "results taken per keyword",
    },
    "--progress": {"required": True, "help": "folder for the stream's checkpoint"},
    "--interval": {
        "help": "keep running and look for new lines this often, such as '1 minute'"
    },
    "--role": {"default": FOCUS_ROLE, "help": "id of the role"},
    "--skills": {"required": True, "help": "YAML file of facets and skills"},
    "--roles": {"required": True, "help": "YAML file of role prototypes"},
    "--syllabus": {
        "action": "append",
        "default": [],
        "help": "YAML syllabus; repeatable",
    },
    "--urls": {"required": True, "help": "text file with one URL per line"},
    "--run-id": {
        "required": True,
        "type": int,
        "help": "the collection run that the list is for",
    },
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "--save": {
        "help": "folder to write the whole result under; otherwise a preview is shown"
    },
}
_RULE_OPTIONS = "--dictionary --context-window --score-floor"
_RESOLVER_OPTIONS = "--data --cache --model --retry"
_TEXT_OPTIONS = "--built-from --layout --merged-log"
_STREAM_OPTIONS = "--log --output --progress --interval"


def _import_dictionary(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import YAML skills, roles and syllabi into dictionary tables."""
    import_dictionary(spark, args.skills, args.roles, args.syllabus, args.dictionary)


def _import_urls(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import a curated text file of board 104 URLs into the url_lists table for one run."""
    import_url_list(spark, args.urls, args.run_id, args.data)


def _collect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse stored board responses into postings, log them and replace the snapshot."""
    responses = Corpus(spark, args.data).responses()
    sources = args.source or BOARDS
    result = collect.collect(
        responses,
        args.output,
        args.log,
        args.snapshot,
        sources,
        args.limit,
        args.keyword,
    )
    print(json.dumps({"appended": result.n_appended, "snapshot": result.n_snapshot}))


def _cycle(spark: SparkSession, args: argparse.Namespace) -> None:
    """Log the new collection runs, merge them into the lake and republish the marts."""
    responses = Corpus(spark, args.data).responses()
    result = cycle.run_cycle(
        responses, _load_rules(spark, args), args.log, args.output, args.database
    )
    _update_charts(spark, args)
    print(json.dumps({"appended": result.n_appended, "changed": result.n_changed}))


def _log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append valid postings from JSON files to the log and replace the snapshot."""
    records = posting_files.read_postings(spark, args.input, args.layout)
    print(
        json.dumps({"appended": intake.log_postings(records, args.log, args.snapshot)})
    )


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the log's valid postings as input for a refresh, and quarantine invalid lines."""
    events, quarantined = intake.replay_log(
        event_log.read_lines(spark, args.log), args.output
    )
    print(json.dumps({"valid": events.count(), "quarantined": quarantined.count()}))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the lake, the marts and the chart data from JSON posting files."""
    rules = _load_rules(spark, args)
    syllabi = _load_syllabi(spark, args)
    _print_json(
        refresh.refresh(
            spark, args.input, args.output, rules, syllabi, args.layout, args.database
        )
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the log into the lake and republish the marts."""
    lines = event_log.read_lines(spark, args.log)
    actions = merge.merge_log(lines, _load_rules(spark, args), args.output)
    refresh.publish(
        open_lake(spark, args.output), MartStore(spark, args.output, args.database)
    )
    _update_charts(spark, args)
    print(json.dumps(_count_by(actions, "action")))


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the lake with synonyms from the dictionary folder's alias_cache."""
    dictionary = _load_dictionary(spark, args)
    texts = _load_source_texts(spark, args)
    cache = dictionary.table("alias_cache")
    changed = merge.backfill_synonyms(
        texts, dictionary, cache, args.output, args.database
    )
    _update_charts(spark, args)
    print(json.dumps({"changed": changed.count()}))


def _resolve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resolve each unknown skill tag once and append the results to the cache."""
    details = _load_details(spark, args)
    taxonomy = _load_dictionary(spark, args).taxonomy()
    resolver = _build_resolver(spark, args)
    results = tags.resolve_unknown(
        details, taxonomy, args.cache, resolver, args.output, args.retry
    )
    print(json.dumps(_count_by(results, "outcome")))


def _upkeep(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resolve unknown skill tags, cache the results and backfill the lake from the cache."""
    result = cycle.maintain_dictionary(
        _load_details(spark, args),
        _load_source_texts(spark, args),
        _load_dictionary(spark, args),
        args.cache,
        _build_resolver(spark, args),
        args.output,
        args.retry,
        args.database,
    )
    _update_charts(spark, args)
    print(
        json.dumps(
            _count_by(result.asked, "outcome") | {"changed": result.changed.count()}
        )
    )


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print every dashboard panel from the published lake and marts as JSON."""
    panels = serve.union_panels(spark, args.output, args.only_role)
    _print_json(panels.orderBy("panel", "role", "place", "item"))


def _skills(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print one role's skill demand from the published mart as JSON."""
    mart = MartStore(spark, args.output).read("role_skill_demand")
    _print_json(demand.skills_for_role(mart, args.role).orderBy("skill_rank"))


def _brief(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print each role's summary metrics from the published marts as JSON."""
    store = MartStore(spark, args.output)
    published = store.read("role_ai_penetration"), store.read("ai_premium")
    summary = dashboard.role_brief(*published).join(
        dashboard.role_headlines(*published), "role"
    )
    _print_json(summary.orderBy("role_order"))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query over a folder of input tables, or a report over a job's output."""
    result = QUERIES[args.name](spark, args.data)
    if args.save:
        files.write_parquet(result, args.save, args.name)
    else:
        result.show()


def _stream_land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tail the log into the raw lake."""
    landing.land_events(_build_log_stream(spark, args)).awaitTermination()


def _stream_dedup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tail the log and deduplicate events by posting and day."""
    sightings.dedup_sightings(_build_log_stream(spark, args)).awaitTermination()


def _stream_normalize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tail the log and normalize each event's posting."""
    landing.normalize_events(
        _build_log_stream(spark, args), _load_rules(spark, args)
    ).awaitTermination()


def _stream_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tail the log and keep daily observation counts per role up to date."""
    stream = _build_log_stream(spark, args)
    sightings.count_daily_sightings(stream, _load_rules(spark, args)).awaitTermination()


def _stream_marts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tail the log and keep all three marts up to date."""
    stream = _build_log_stream(spark, args)
    marts.maintain_marts(
        stream, _load_rules(spark, args), database=args.database
    ).awaitTermination()


_COMMANDS = {
    "import-dictionary": (
        _import_dictionary,
        "--skills --roles --syllabus --dictionary",
    ),
    "import-urls": (_import_urls, "--urls --run-id --data"),
    "collect": (
        _collect,
        "--data --source --keyword --limit --output --log --snapshot",
    ),
    "cycle": (_cycle, f"--data --log {_RULE_OPTIONS} --output --database"),
    "log": (_log, "--input --layout --log --snapshot"),
    "replay": (_replay, "--log --output"),
    "refresh": (_refresh, f"--input --layout {_RULE_OPTIONS} --output --database"),
    "merge": (_merge, f"--log {_RULE_OPTIONS} --output --database"),
    "backfill": (_backfill, f"{_TEXT_OPTIONS} {_RULE_OPTIONS} --output --database"),
    "resolve": (_resolve, f"{_RESOLVER_OPTIONS} {_RULE_OPTIONS} --output"),
    "upkeep": (
        _upkeep,
        f"{_RESOLVER_OPTIONS} {_TEXT_OPTIONS} {_RULE_OPTIONS} --output --database",
    ),
    "dashboard": (_dashboard, "--only-role --output"),
    "skills": (_skills, "--role --output"),
    "brief": (_brief, "--output"),
    "query": (_query, "name --data --save"),
    "stream-land": (_stream_land, _STREAM_OPTIONS),
    "stream-dedup": (_stream_dedup, _STREAM_OPTIONS),
    "stream-normalize": (_stream_normalize, f"{_STREAM_OPTIONS} {_RULE_OPTIONS}"),
    "stream-daily": (_stream_daily, f"{_STREAM_OPTIONS} {_RULE_OPTIONS}"),
    "stream-marts": (_stream_marts, f"{_STREAM_OPTIONS} {_RULE_OPTIONS} --database"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command."""
    parser = argparse.ArgumentParser(prog="hirelake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in options.split():
            command.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    try:
        args.run(build_session(), args)
    except (files.NotPublishedError, merge.MissingTextError) as exc:
        sys.exit(str(exc))


def _load_dictionary(spark: SparkSession, args: argparse.Namespace) -> Dictionary:
    return Dictionary(spark, args.dictionary, args.context_window, args.score_floor)


def _load_rules(spark: SparkSession, args: argparse.Namespace) -> Rules:
    return _load_dictionary(spark, args).rules()


def _load_syllabi(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    dictionary = _load_dictionary(spark, args)
    return dictionary.table("syllabi") if dictionary.has("syllabi") else None


def _load_source_texts(
    spark: SparkSession, args: argparse.Namespace
) -> list[DataFrame]:
    """Load the valid source records and events that the lake was built from."""
    logs = (event_log.read_lines(spark, log_path) for log_path in args.merged_log)
    texts = [
        event_log.select_valid_events(event_log.parse_lines(lines)) for lines in logs
    ]
    if args.built_from:
        records = posting_files.read_postings(spark, args.built_from, args.layout)
        texts.append(validation.select_valid_records(validation.with_status(records)))
    return texts or sys.exit("Name the lake's texts with --built-from or --merged-log.")


def _load_details(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return board104.parse_details(Corpus(spark, args.data).table("detail_responses"))


def _build_resolver(
    spark: SparkSession, args: argparse.Namespace
) -> resolvers.Resolver:
    dictionary = _load_dictionary(spark, args)
    if not args.model:
        return resolvers.spelling_resolver(dictionary.taxonomy())
    completion_fn = pkgutil.resolve_name(args.model)
    skills = dictionary.skill_rules().skills
    return resolvers.model_resolver(completion_fn, skills, name=args.model)


def _count_by(df: DataFrame, column: str) -> dict[str, int]:
    return dict(df.groupBy(column).count().collect())


def _update_charts(spark: SparkSession, args: argparse.Namespace) -> None:
    refresh.write_chart_data(
        MartStore(spark, args.output), args.output, _load_syllabi(spark, args)
    )


def _build_log_stream(spark: SparkSession, args: argparse.Namespace) -> LogStream:
    return LogStream(spark, args.log, args.output, args.progress, args.interval)


def _print_json(report: DataFrame) -> None:
    """Collect a report and print it as JSON; the number of roles and skills bounds its size."""
    print(
        json.dumps(
            [row.asDict() for row in report.collect()], ensure_ascii=False, indent=2
        )
    )
