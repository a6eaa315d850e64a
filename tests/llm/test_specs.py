"""Test reports against their SQL specs on realistic, synthetic edge-case and empty corpora."""

import random

import duckdb
import pyarrow.parquet as pq
import pytest

from fleetlake.llm import queries, specs
from fleetlake.llm.tables import TABLES
from tests.compare import assert_tables_equal
from tests.llm.corpus import generate_random_text
from tests.rows import frame

SPEC_SQL_BY_QUERY = {
    queries.repeated_passages: specs.REPEATED_PASSAGES_SQL,
    queries.document_quality: specs.DOCUMENT_QUALITY_SQL,
    queries.near_duplicate_groups: specs.NEAR_DUPLICATE_GROUPS_SQL,
}


def write_corpus(spark, output_dir, rows):
    frame(spark, TABLES["documents"], rows).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def awkward_corpus(spark, tmp_path_factory):
    rng = random.Random(0)
    passage = generate_random_text(rng, 80)
    boilerplate = generate_random_text(rng, 20)
    texts = [
        None,
        "",
        " \n\t",
        "One",
        "one",
        "É a",
        "é A",
        "🚚" * 90,
        passage,
        passage.upper(),
    ]
    texts += [
        f"{passage} {generate_random_text(rng, n_extra_words)}"
        for n_extra_words in (5, 13, 14, 30)
    ]
    texts += [
        f"{generate_random_text(rng, 3 * page)}\n{boilerplate}, page {page}\r\n\n---"
        for page in range(9)
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    rows += [*rows[7:10], (None, passage, "en", "other", 0)]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), [])


@pytest.mark.parametrize("corpus", ["fleet_dir", "awkward_corpus", "empty_corpus"])
@pytest.mark.parametrize("report", SPEC_SQL_BY_QUERY)
def test_report_matches_sql_spec(request, spark, report, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(f"{corpus_dir}/documents.parquet"))
        expected = conn.sql(SPEC_SQL_BY_QUERY[report]).to_arrow_table()
    assert_tables_equal(report(spark, corpus_dir).toArrow(), expected)
