import pyarrow.compute as pc

from patronlens.llm.filtering import filter_by_text
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df


def test_preserves_columns_of_any_name_and_type(spark):
    docs = make_df(spark, enumerate(EDGE_CASE_TEXTS)).selectExpr(
        "*",
        "1.50 AS `a.b`",
        "map('k', array(doc_id, NULL)) AS _0",
        "TIMESTAMP '2024-03-31 02:30:00.000001' AS twice",
        "struct(binary(text) AS raw, TIMESTAMP_NTZ '1500-01-01 00:00:00' AS at) AS twice",
        "NULL AS nothing",
    )
    filtered = filter_by_text(
        docs, lambda texts: pc.is_valid(texts).to_numpy(zero_copy_only=False)
    )
    assert filtered.dtypes == docs.dtypes
    assert filtered.collect() == docs.filter("text IS NOT NULL").collect()
