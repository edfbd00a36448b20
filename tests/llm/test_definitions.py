import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crosswind.llm import definitions, queries
from tests.compare import assert_same_table, run_sql
from tests.llm.corpus import CORPUS_SCHEMA, EDGE_CASE_ROWS

DEFINITIONS = {
    queries.quality_verdicts: definitions.QUALITY_VERDICTS_SQL,
    queries.language_model_scores: definitions.LANGUAGE_MODEL_SCORES_SQL,
}


@pytest.fixture
def odd_corpus_dir(tmp_path):
    rows = [dict(zip(CORPUS_SCHEMA.names, row)) for row in EDGE_CASE_ROWS]
    pq.write_table(
        pa.Table.from_pylist(rows, CORPUS_SCHEMA), tmp_path / "documents.parquet"
    )
    return str(tmp_path)


@pytest.mark.parametrize("corpus", ["sample_dir", "odd_corpus_dir"])
@pytest.mark.parametrize("query", DEFINITIONS)
def test_query_matches_reference_sql(spark, request, query, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    assert_same_table(
        query(spark, corpus_dir), run_sql(DEFINITIONS[query], corpus_dir, ["documents"])
    )
