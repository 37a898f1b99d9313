"""Tests for tag resolution and phrase discovery, using synthetic spellings and model responses."""

import json
import random
import re
from dataclasses import replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa

from hirelake.collection import board104
from hirelake.jobs import tags as tag_jobs
from hirelake.plans import audits
from hirelake.plans.corpus import Corpus
from hirelake.storage import files
from hirelake.vocabulary import phrases, tags, token_blocks
from hirelake.vocabulary.resolvers import model_resolver, spelling_resolver
from tests.support import run_reference_query, rows, shuffled_rows


def spellings(spark, surfaces):
    return spark.createDataFrame([(surface,) for surface in surfaces], "surface string")


def resolution(odd, cache_path, resolver, output_dir):
    details_df = board104.parse_details(odd.table("detail_responses"))
    return partial(
        tag_jobs.resolve_unknown,
        details_df,
        odd.taxonomy(),
        cache_path,
        resolver,
        str(output_dir),
    )


def test_spelling_resolver_resolves_only_unambiguous_fuzzy_matches(spark):
    skills = {
        "oven": ["hot oven"],
        "porch": ["porch"],
        "torch": ["torch"],
        "kiln": ["kiln", "窯爐"],
    }
    taxonomy_df = spark.createDataFrame(
        skills.items(), "skill_id string, aliases array<string>"
    )
    expected = {
        "hot-oven": "oven",
        "hto oven": "oven",
        "hot ove": "oven",
        "hotovens": "oven",
    }
    expected |= {"por ch": "porch", "tor.ch": "torch", "窯 爐": "kiln"}
    unresolvable = ["orch", "zorch", "kilt", "otovenh", "-", "hot oven" * 1000]
    resolved_df = spelling_resolver(taxonomy_df)(
        spellings(spark, [*expected, *unresolvable])
    )
    assert dict(rows(resolved_df)) == expected


def test_model_resolver_validates_responses(spark, rules):
    responses = {
        "weaver": 'Sure: {"weaver": "loom", "unasked": "loom"}',
        "lunch": '{"lunch": null}',
        "invented": '{"invented": "no_such_skill"}',
        "listed": '{"listed": ["loom"]}',
        "garbled": "{not json",
    }

    def fake_complete(prompt):
        (spelling,) = json.loads(prompt.splitlines()[-1])["spellings"]
        return responses[spelling]

    resolved_df = model_resolver(fake_complete, rules.skills, batch_size=1)(
        spellings(spark, responses)
    )
    assert dict(rows(resolved_df)) == {"weaver": "loom", "lunch": None}


def test_each_spelling_is_sent_to_model_once(odd, rules, tmp_path):
    request_log = tmp_path / "asked.txt"

    def fake_complete(prompt):
        batch = json.loads(prompt.splitlines()[-1])["spellings"]
        with request_log.open("a") as log_file:
            log_file.write("".join(f"{spelling}\n" for spelling in batch))
        return json.dumps(
            {spelling: {"seive": "sieve"}.get(spelling) for spelling in batch}
        )

    files.write_parquet(odd.table("alias_cache"), str(tmp_path), "cache")
    cache_path = f"{tmp_path}/cache"
    resolver = model_resolver(fake_complete, rules.skills)
    resolve = resolution(odd, cache_path, resolver, tmp_path)
    assert rows(resolve(), "surface", "outcome") == [
        ("quern", "rejected"),
        ("seive", "resolved"),
    ]
    assert resolve().isEmpty()
    assert sorted(request_log.read_text().split()) == ["quern", "seive"]
    entry_ids = rows(odd.spark.read.parquet(cache_path), "entry_id")
    assert len(set(entry_ids)) == len(entry_ids) == odd.table("alias_cache").count() + 2


def test_failed_model_call_is_isolated_and_retried_only_on_request(
    odd, rules, tmp_path
):
    def fake_complete(prompt):
        (spelling,) = json.loads(prompt.splitlines()[-1])["spellings"]
        return json.dumps(
            {spelling: {"seive": "sieve", "lunch": None, "lo om": "loom"}[spelling]}
        )

    cache_path = f"{tmp_path}/cache"
    resolver = model_resolver(fake_complete, rules.skills, batch_size=1)
    resolve = resolution(odd, cache_path, resolver, tmp_path)
    assert rows(resolve().filter("outcome = 'failed'"), "surface") == [("quern",)]
    assert tag_jobs.read_cache(odd.spark, cache_path).count() == 3
    assert resolve().isEmpty()
    assert rows(resolve(retry=True), "surface") == [("quern",)]
    assert (
        rows(tag_jobs.read_attempts(odd.spark, str(tmp_path)), "resolver")
        == [("model",)] * 5
    )


def test_fuzzy_matches_agree_with_cached_resolutions(spark, data_dir):
    corpus = Corpus(spark, f"{data_dir}/sf0.01")
    reference = run_reference_query(
        corpus.folder, "SELECT * FROM canonicalize_skill_tags"
    )
    tag_rows = rows(reference, "surface", "resolution", "skill_id")
    attempted = rows(audits.resolve_unknown_tags(spark, corpus.folder), "surface")
    assert attempted == [
        (surface,) for surface, status, _ in tag_rows if status in ("miss", "stale")
    ]

    cached = {
        surface: skill
        for surface, status, skill in tag_rows
        if status in ("cached", "rejected")
    }
    matches = rows(spelling_resolver(corpus.taxonomy())(spellings(spark, cached)))
    assert len(matches) >= 0.25 * len(cached)
    assert sum(cached[surface] == skill for surface, skill in matches) >= 0.9 * len(
        matches
    )


def test_queue_unresolved_is_idempotent(odd, tmp_path):
    details_df = board104.parse_details(odd.table("detail_responses"))
    resolved_df = tags.canonicalize_tags(
        details_df, odd.taxonomy(), odd.table("alias_cache")
    )
    for _ in range(2):
        tag_jobs.queue_unresolved(resolved_df, str(tmp_path))
    queue_df = odd.spark.read.parquet(f"{tmp_path}/tag_queue")
    assert rows(queue_df, "surface", "resolution") == [
        ("quern", "stale"),
        ("seive", "miss"),
    ]


def test_discovers_phrases_in_skill_contexts_and_ignores_boilerplate(spark, odd, rules):
    rng = random.Random(9)
    terms = [
        "Loom",
        "kiln",
        "篩網",
        "porch",
        "echo",
        "釉藥調配",
        "Glaze Wheel",
        "seive",
    ]
    templates = (
        "熟悉{}與{}者佳",
        "曾以{}、{}完成專案",
        "You have used {} and {}\r\n",
        "Plus: {} / {}.",
    )
    texts = [
        "本公司提供獎金與旅遊。\nWe have snacks and games.\n"
        + rng.choice(templates).format(*rng.sample(terms, 2))
        for _ in range(300)
    ]
    postings_df = spark.createDataFrame(
        [(str(i), "", text) for i, text in enumerate([*texts, "", "🎉"])],
        "posting_id string, title string, jd_text string",
    )
    phrases_df = phrases.discover_skill_phrases(
        postings_df, rules, spelling_resolver(odd.taxonomy())
    )
    assert set(
        rows(phrases_df.filter("score > 0.7"), "phrase", "suggestion", "skill_id")
    ) == {
        ("釉藥調配", "new_skill", None),
        ("glaze wheel", "new_skill", None),
        ("seive", "synonym", "sieve"),
    }
    assert not {("旅遊",), ("games",), ("snacks",)} & set(rows(phrases_df, "phrase"))


def test_discovers_phrase_that_occurs_only_in_rare_contexts(spark, odd, rules):
    templates = [f"a b c d e before{i} {{}} after{i} f g h" for i in range(300)]
    texts = [template.format("Loom") for template in templates + templates[:60]]
    texts += [template.format("slow salt glaze firing") for template in templates[60:]]
    postings_df = spark.createDataFrame(
        [(str(i), "", text) for i, text in enumerate(texts)],
        "posting_id string, title string, jd_text string",
    )
    phrases_df = phrases.discover_skill_phrases(
        postings_df, rules, spelling_resolver(odd.taxonomy())
    )
    assert rows(phrases_df, "phrase", "n_postings") == [("slow salt glaze firing", 240)]


def phrases_in(spark, odd, rules, records, **options):
    """Return all phrases discovered in (posting_id, text) pairs, regardless of count or score."""
    postings_df = spark.createDataFrame(records, "posting_id string, jd_text string")
    postings_df = postings_df.selectExpr("*", "'' AS title")
    resolver = spelling_resolver(Corpus(spark, odd.folder).taxonomy())
    phrases_df = phrases.discover_skill_phrases(
        postings_df, rules, resolver, 1, 0.0, **options
    )
    return rows(phrases_df, "phrase", "n_postings", "score")


def test_phrase_discovery_avoids_token_level_shuffle(strained_spark, odd, rules):
    filler = " and so on," * 200
    records = [
        (f"{term} {i}", f"before{i} {term} after{i}{filler}")
        for i in range(20)
        for term in ("Loom", "salt glaze")
    ]
    with shuffled_rows(strained_spark) as shuffle_counts:
        actual = phrases_in(strained_spark, odd, rules, records)
    assert actual == [("salt glaze", 20, 1.0)]
    assert max(shuffle_counts) < len(filler.split())


def test_phrases_respect_length_limits_and_script_and_gap_boundaries(
    spark, odd, rules, monkeypatch
):
    terms = [
        "Loom",
        "c++ x.y",
        "a b c",
        "釉 藥",
        "釉藥調",
        "釉藥調配",
        "釉",
        "釉 x",
        "3d",
        "a kiln b",
    ]
    records = [(term, f"({term})") for term in terms]
    records += [("open", "(cut"), ("shut", ")"), ("blank", ""), ("missing", None)]
    records += [(None, "(twice) (twice)")] * 2
    discover = partial(phrases_in, spark, odd, rules, max_words=2, max_characters=3)

    shared_block_rows = discover(records)
    expected = {"c++ x.y": 1, "釉 藥": 1, "釉藥調": 1, "twice": 1, "a": 1, "b c": 1}
    assert {
        phrase: n_postings for phrase, n_postings, _ in shared_block_rows
    } == expected
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 1)
    assert discover(records) == shared_block_rows
    assert discover([]) == []


def test_token_blocks_match_reference_regex_tokenizer():
    # Random text that exercises every tokenization rule for words, whitespace and line breaks.
    rng, alphabet = random.Random(4), "az09++##..--  \t\xa0\u3000\r\n\x85\u2028\0é釉🎉"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(5000)]
    postings = pa.record_batch(
        {"posting_id": texts, "gaps": [[f"<{text}>"] for text in texts]}
    )

    actual = []
    for batch in token_blocks.encode([postings], block_bytes=20_000):
        (block,) = batch.to_pylist()
        codes = np.frombuffer(block["codes"], np.min_scalar_type(len(block["tokens"])))
        tokens = [block["tokens"][code] for code in codes]
        actual += [tokens[start:end] for start, end in pairwise(block["gap_offsets"])]

    token_pattern = re.compile(r" ?(?:[a-z0-9][a-z0-9+#]*(?:[.-][a-z0-9+#]+)*|[^ ])")
    normalized_texts = (re.sub("\r\n|[\r\x85\u2028]", "\n", text) for text in texts)
    assert actual == [
        token_pattern.findall(re.sub("[ \t\xa0\u3000]+", " ", text))
        for text in normalized_texts
    ]


def test_phrase_discovery_recovers_held_out_skills(spark, data_dir):
    corpus = Corpus(spark, f"{data_dir}/sf0.01")
    rules = corpus.skill_rules()
    common_skills_sql = (
        "SELECT skill_id FROM lake_posting_skills GROUP BY 1 HAVING count(*) >= 30"
    )
    held_out = {
        skill_id
        for (skill_id,) in rows(run_reference_query(corpus.folder, common_skills_sql))[
            ::5
        ]
    }
    reduced_rules = replace(
        rules, skills=tuple(s for s in rules.skills if s.skill_id not in held_out)
    )
    resolver = spelling_resolver(corpus.taxonomy())
    discovered = rows(
        phrases.discover_skill_phrases(corpus.postings(), reduced_rules, resolver),
        "phrase",
    )
    recovered = {
        s.skill_id
        for s in rules.skills
        if any((alias,) in discovered for alias in s.aliases)
    }
    assert len(recovered & held_out) >= 0.9 * len(held_out)
    assert len(discovered) <= 20 * len(held_out)
