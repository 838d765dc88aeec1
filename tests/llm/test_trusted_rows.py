"""Tests for sampling the classifier's trusted documents by ID, using synthetic text."""

from shelfprice.llm.quality_classifier import (
    _sample_feature_levels,
    extract_features,
    sample_trusted_rows,
)
from tests.chains import create_df
from tests.llm.corpora import TextGenerator, create_documents_df

ID_SCHEMA = {"doc_id": "bigint", "hash": "string"}


def test_trusted_sample_matches_semi_join_without_shuffling_features(
    spark, written_plans
):
    session = spark.newSession()
    generator = TextGenerator(21)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    texts = [generator.prose(30) for _ in range(60)] * 2 + [None, ""]
    features_df = extract_features(
        create_documents_df(session, [*enumerate(texts), (None, "no id")])
    )
    ids_df = create_df(
        session, ID_SCHEMA, [(n, "x") for n in [*range(0, 122, 2), 4, None, 999]]
    )
    written_plans.clear()
    sampled_df = sample_trusted_rows(features_df, ids_df, 12)
    (plan,) = written_plans
    assert "features" not in plan[: plan.index("Join ")]

    expected = _sample_feature_levels(
        features_df.join(ids_df, "doc_id", "left_semi"), 12
    )
    assert 0 < len(expected) == sampled_df.count()
    assert (_sample_feature_levels(sampled_df, 12) == expected).all()
    assert (
        sample_trusted_rows(features_df, create_df(session, ID_SCHEMA, [])).collect()
        == []
    )
