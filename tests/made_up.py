"""Small input tables covering edge cases. All names, text and malformed records are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hirelake.schemas import INPUT_TABLES

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

DICTIONARY = {
    "skill_facets": [(1, "base", False), (2, "generative", True), (3, "web", None)],
    "skill_defs": [
        (1, "loom", "Draft", 2, None, None, ["team"]),
        (
            2,
            "loom",
            "Loom",
            1,
            None,
            None,
            [" LOOM\u3000", "loom.io", "", None, "織布"],
        ),
        (3, "kiln", "kiln", 1, None, False, ["kiln", "k++", "hot oven"]),
        (4, "sieve", "Sieve, fine", 1, None, None, ["sieve", "k", "篩網"]),
        (5, "muse", "Muse", 2, None, True, ["muse", "靈感 ai"]),
        (6, "echo", "Echo", 2, None, None, ["echo", "hot oven"]),
        (7, "crate", "Crate", 2, False, None, ["crate"]),
        (8, "porch", "Porch", 3, None, None, ["porch", ".porch"]),
        (9, "ledger", "Ledger", 10, True, None, ["ledger"]),
        (10, "tact", "Tact", 1, None, None, None),
    ],
    "role_prototypes": [
        ("data_scientist", 1, True, ["Science"], ["sieve", "sieve"], ["kiln", "sieve"]),
        (
            "data_engineer",
            2,
            True,
            ["ML Dev", None],
            ["loom", "kiln"],
            ["crate", "ghost"],
        ),
        ("ai_engineer", 3, None, None, ["muse", "echo"], [None]),
        ("backend", 4, False, ["後端"], ["porch"], ["crate"]),
        ("caretaker", 5, False, ["care"], ["crate"], None),
        ("other", 6, None, ["clerk"], ["ledger"], None),
    ],
    "syllabi": [
        (
            1,
            "A",
            "Weaving",
            None,
            None,
            None,
            ["loom", "loom", None, "Kiln"],
            ["K++ basics", ""],
        ),
        (
            2,
            None,
            None,
            None,
            None,
            "data_scientist",
            None,
            ["a muse, a hot oven", None],
        ),
        (3, "C", "Nothing", None, None, "juggler", ["loom"], []),
        (
            4,
            "D",
            "All",
            None,
            None,
            "backend",
            "porch crate loom kiln sieve muse".split(),
            None,
        ),
    ],
    "alias_cache": [
        (1, " Lo  om", "kiln", datetime(2026, 1, 1, tzinfo=UTC)),
        (2, "lo om", "loom", datetime(2026, 1, 1, tzinfo=UTC)),
        (3, "ecko", "echo", datetime(2026, 1, 2, tzinfo=UTC)),
        (4, " ", "loom", datetime(2026, 1, 2, tzinfo=UTC)),
        (5, "lunch", None, datetime(2026, 1, 2, tzinfo=UTC)),
        (6, "quern", "retired", datetime(2026, 1, 2, tzinfo=UTC)),
    ],
}

WORDS = (
    "Loom",
    "loom.io",
    "織布",
    "kiln",
    "K++",
    "hot oven",
    "sieve",
    "篩網",
    "MUSE",
    "靈感 AI",
    "echo",
    "crate",
    "porch",
    "x.porch",
    "ledger",
    "lo om",
    "ecko",
    "heirloom",
    "熟悉",
    "required",
    "İ",
    "🎉",
    "night shift",
    "福利",
    "2026",
    "w" * 90,
    "。" * 150,
)
SALARIES = (
    None,
    "",
    "面議 4 萬",
    "0",
    "時薪 ２００",
    "年薪 900,000 以上",
    "70,000~50,000",
    "1.5 TWD/ hr",
    *(f"月薪 {amount:,} 元" for amount in range(31_000, 91_000, 3_000)),
)


def at(day: float) -> datetime:
    """Return the timestamp ``day`` days after 2026-01-31 23:30 UTC, just before a month boundary."""
    return datetime(2026, 1, 31, 23, 30, tzinfo=UTC) + timedelta(days=day)


def posting(job_id: str | None, jd_text: str | None = "", **fields) -> dict:
    return {"source": "104", "source_job_id": job_id, "jd_text": jd_text} | fields


def make_event_line(event_time: datetime | str | None, fields: dict) -> str:
    event = {"event_type": "posting_seen", "event_time": event_time, "posting": fields}
    return json.dumps(event, default=datetime.isoformat)


def write_tables(folder: Path, tables: dict[str, list]) -> str:
    """Write all input tables to Parquet from tuples or dicts. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        pq.write_table(table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def table(name: str, rows: list) -> pa.Table:
    columns = map(str.split, INPUT_TABLES[name].split(","))
    schema = pa.schema({column: _TYPES[data_type] for column, data_type in columns})
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def generate_skewed_tables(seed: int = 1) -> dict[str, list]:
    """Generate a full dataset where one posting and one employer each have a third of the rows."""
    rng = random.Random(seed)
    records = [
        _random_posting(rng) | {"record_id": record_id}
        for record_id in rng.sample(range(999), 450)
    ]
    roles = (None, "chef", "other", "backend", "data_engineer", "data_scientist")
    labels = [
        (
            f"104:{rng.randrange(90)}",
            rng.choice(roles),
            rng.choice((None, at(0), at(1))),
        )
        for _ in range(150)
    ]
    tables = {
        "raw_postings": records,
        "posting_log": _random_event_log(rng),
        "role_labels": labels,
    }
    skill_ids = [skill[1] for skill in DICTIONARY["skill_defs"]]
    tables["syllabi"] = DICTIONARY["syllabi"] + [
        {"syllabus_id": syllabus_id, "taught": rng.sample(skill_ids, rng.randrange(10))}
        for syllabus_id in range(10, 150)
    ]
    return DICTIONARY | tables | _responses()


def _random_posting(rng: random.Random) -> dict:
    job_id = rng.choice(("hot", str(rng.randrange(90)), str(rng.randrange(90))))
    text = rng.choice(" 、\n").join(rng.choices(WORDS, k=rng.randrange(8)))
    return posting(
        rng.choices((job_id, "", None), (30, 1, 1))[0],
        rng.choices((text, None), (20, 1))[0],
        source=rng.choices(("104", "cake", "other", "Cake", None), (20, 10, 3, 1, 1))[
            0
        ],
        url=rng.choice(
            (None, "?only", f"/{rng.randrange(60)}", f"/{rng.randrange(60)}?x")
        ),
        title=rng.choice(
            (None, "HTML Developer", "Science clerk", "後端", ' "Care", \\ \r\nx ')
        ),
        company=rng.choice(
            (" Big\u3000 Agency", "big agency", None, "小店", "Inkwell", "Umber")
        ),
        salary_raw=rng.choice(SALARIES),
        posted_date=rng.choices(
            ("2026-01-05", None, "2026-02-30", "2026-1-5"), (20, 5, 1, 1)
        )[0],
        seniority_raw=rng.choice(
            (None, "不拘", "1~3年", "５\u3000年", "0年", "7年", "2026年")
        ),
        fetched_at=rng.choice(
            (None, *map(at, (0, 0.03, 1, 29, 95, 130, 130.000001, 160)))
        ),
    )


def _random_event_log(rng: random.Random) -> list[tuple]:
    event_times = (
        None,
        "soon",
        "2026-02-01T07:59:59+08:00",
        "2026-01-31T23:59:59",
        *map(at, (0, 1, 40)),
    )
    lines = [
        make_event_line(rng.choice(event_times), _random_posting(rng))
        for _ in range(240)
    ]
    lines += lines[:9]
    # Deliberately corrupted lines.
    lines += [
        None,
        "",
        "\u3000\t",
        "[]",
        "null",
        lines[0][:-9],
        lines[0] + " tail",
        lines[0] * 2,
    ]
    lines += [
        '{"posting": "x"}',
        '{"posting": {}}',
        "{'posting': {}}",
        '{"event_time": 1}',
    ]
    lines += [
        make_event_line(None, posting("7", url=url))
        for url in (7, 1.5, 1e300, True, ["a"], {})
    ]
    lines += [make_event_line(None, posting("7", fetched_at="2026-01-31 10:00:00"))]
    return [(line_id, at(line_id % 5), line) for line_id, line in enumerate(lines)]


def _responses() -> dict[str, list]:
    entries = [
        {
            "jobNo": 11,
            "jobName": "ML Dev",
            "description": "Loom\r\n 薪優 台北 ",
            "periodDesc": "3年",
        },
        {
            "jobNo": "",
            "link": {"job": "job/job/12"},
            "title": "Alt",
            "desc": "kiln",
            "salary": "9",
        },
        {"title": "No id", "company": "小店", "addressRegion": " "},
        None,
        *(
            {"jobNo": "13", "custName": None, "company": "Umber", "desc": "echo"}
            for _ in range(18)
        ),
    ]
    listing = json.dumps({"data": {"list": entries}, "note": "served by Cloudflare"})
    links = """<!-- <a href="/job/0"> --><A class=x HREF='/job/11/?a=1&amp;b'>a</A>
        <a href="/job/11/?c"><a href="https://board104.example/job/13"><a href="/job/cut" """
    cake_links = """<a href=" companies/a/jobs/b?x "><a href="//cake.example/companies/a/jobs/b">
        <a href="http://far.example/companies/c/jobs/d"><a href="/en/companies/e/jobs/f/">"""
    searches = [
        (1, "104", 0, "k++ *~", 200, listing),
        (1, "104", 0, "k++ *~", 500, ""),
        (1, "104", 1, "織布", 200, listing[:-30]),
        (1, "cake", 0, "k++ *~", 200, cake_links),
        (1, "cake", 1, "織布", 200, cake_links[:40]),
        (2, "104", 0, "織布", 200, "<title>JUST a Moment</title>"),
        (2, "104", 0, "織布", 302, listing),
        (2, "104", 1, "web", 200, links),
        (2, "elsewhere", 0, "web", None, None),
        (3, "104", 0, "web", 200, listing),
    ]
    tags = {
        "specialty": ["Loom", None, "", "lo\xa0om", "quern"],
        "skill": ["lunch", "seive", "k"],
    }
    details = [
        (
            1,
            "11",
            200,
            json.dumps({"data": {"condition": tags, "salary": "月薪 50,000"}}),
        ),
        (
            1,
            "13",
            200,
            json.dumps({"jobDetail": {"jobDescription": "porch"}, "condition": tags}),
        ),
        (1, "13", 403, None),
        (1, "job/12", 200, '{"salary": "1", "address": "cut'),
        (1, "", 200, '{"salary": "1"}'),
        (2, "11", 200, '{"data": null, "salary": "1"}'),
    ]
    page = """<head><title>x</title></head><header><a>104人力銀行</a><a>甲公司</a><a>乙公司</a></header>
        <H1> <b>ML</b> Dev&nbsp;</H1><dt>工作待遇</dt><dt>上班地點</dt><dd>新竹 &amp;lt; &#x1F389;</dd>
        <p>熟悉 muse echo<br/>工作經歷<script>var h = "<h1>";"""
    cake_page = """<h2> </h2><a href='/companies/a'>A &quot;Co</a><span>twd</span><p>月薪 1</p>
        <div class="x salary"><b>50,000</b> + ntd</div><li>remote loom</li>"""
    pages = [
        (2, "104", "https://board104.example/job/11", 200, "<p>only text &copy;</p>"),
        (2, "104", "https://board104.example/job/13", 200, page),
        (3, "104", "https://board104.example/job/13", 200, "<p>old</p>"),
        (3, "104", "https://board104.example/job/13", 200, page),
        (3, "104", "https://board104.example/job/14", 503, page),
        (1, "cake", "https://cake.example/companies/a/jobs/b", 200, cake_page),
        (1, "cake", "http://far.example/companies/c/jobs/d", 200, "<style>"),
    ]
    urls = [
        None,
        "\u3000# note",
        "stray",
        "/",
        "/job/14",
        "//board104.example/job/13?x",
    ]
    urls += [" /job/13\t"] * 9

    def build_rows_with_duplicates(responses: list[tuple]) -> list[tuple]:
        numbered_rows = [
            (n, *row[:-1], at(n // 4), row[-1]) for n, row in enumerate(responses)
        ]
        return numbered_rows + numbered_rows[:2]

    return {
        "search_responses": build_rows_with_duplicates(searches),
        "detail_responses": build_rows_with_duplicates(details),
        "job_pages": build_rows_with_duplicates(pages),
        "url_lists": [(line_id, 3, line) for line_id, line in enumerate(urls)],
    }
