"""Tests for the predefined corpus queries and the pipeline, using the shared test tables."""

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from hirelake.llm import duckdb_statements, queries
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_tables_equal, rows

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
}


def ask(folder, statement, **dataframes):
    with duckdb.connect() as connection:
        for name in TABLES.keys() - dataframes.keys():
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(statement))


@pytest.fixture
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_copies, duckdb_statements.EXACT_COPIES_SQL),
        (queries.line_dedup_digests, duckdb_statements.LINE_DEDUP_DIGESTS_SQL),
        (
            queries.near_duplicate_components,
            duckdb_statements.NEAR_DUPLICATE_COMPONENTS_SQL,
        ),
    ],
    ids=["exact", "lines", "near"],
)
def test_query_matches_duckdb_reference(spark, folder, query, statement):
    assert_tables_equal(query(spark, folder), ask(folder, statement))


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_per_class_recall_on_held_out_documents(spark, data_dir, query, label):
    recall_sql = f"""SELECT avg((predicted = {label})::INT) FROM scores JOIN labels USING (doc_id)
                  WHERE held_out GROUP BY {label}"""
    folder = f"{data_dir}/sf0.1"
    assert min(rows(ask(folder, recall_sql, scores=query(spark, folder))))[0] >= 0.9


def test_digest_packing_and_neighbour_queries_cover_all_input_ids(
    spark, folder, tokenizer_dir
):
    doc_ids = rows(ask(folder, "SELECT doc_id FROM documents"))
    assert (
        rows(queries.sentencepiece_digests(spark, folder, tokenizer_dir), "doc_id")
        == doc_ids
    )
    first_chunks = queries.packed_pieces(spark, folder, tokenizer_dir).filter(
        "piece = 0"
    )
    assert rows(first_chunks, "doc_id") == doc_ids
    query_ids = rows(
        ask(folder, "SELECT vec_id FROM embeddings WHERE vec_id % 100 = 0")
    )
    assert (
        rows(queries.nearest_embeddings(spark, folder).filter("rank = 10"), "query_id")
        == query_ids
    )


@pytest.mark.usefixtures("tokenizer_dir")
def test_pipeline_matches_operators_applied_sequentially(spark, folder):
    docs = queries.read_table(spark, folder, "documents")
    for score_query, accepted_label in (
        (queries.quality_scores, 1),
        (queries.toxicity_scores, 0),
    ):
        docs = docs.join(
            score_query(spark, folder).filter(f"predicted = {accepted_label}"),
            "doc_id",
            "semi",
        )
    for statement, predicate in (
        (duckdb_statements.EXACT_COPIES_SQL, "kept"),
        (duckdb_statements.NEAR_DUPLICATE_COMPONENTS_SQL, "doc_id = component_id"),
    ):
        dedup_sql = f"FROM documents SEMI JOIN (FROM ({statement}) WHERE {predicate}) USING (doc_id)"
        docs = spark.createDataFrame(ask(folder, dedup_sql, documents=docs))
    packed = corpus_pipeline.run(spark, folder)
    assert rows(packed.filter("piece = 0"), "doc_id") == rows(docs, "doc_id")


@pytest.mark.usefixtures("tokenizer_dir")
def test_every_stage_handles_edge_case_rows_and_extra_columns(spark, data_dir):
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (5, "x"),
        (5, "same id"),
    ]
    docs = with_conflicting_columns(documents(spark, edge_cases))
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        filtered = stage(spark, docs, f"{data_dir}/sf0.001")
        assert filtered.columns == docs.columns
        assert set(rows(filtered)) <= set(rows(docs))
    assert pack(spark, docs, f"{data_dir}/sf0.001").filter("piece = 0").count() == len(
        edge_cases
    )


@pytest.mark.usefixtures("tokenizer_dir")
def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
