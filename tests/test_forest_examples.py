from hazecast.jobs import offline
from hazecast.models import forests
from hazecast.schema import FEATURES


def test_training_data_is_cached_for_both_forests_then_unpersisted(
    spark, tmp_path, monkeypatch
):
    column_exprs = [
        f"double(id % {n + 2}) AS `{name}`"
        for n, name in enumerate([*FEATURES, *offline.LABELS])
    ]
    calls = []
    original_fit_forest = forests.fit_forest

    def spy_fit_forest(examples, label, **options):
        calls.append((examples, examples.storageLevel.useMemory))
        return original_fit_forest(examples, label, **options)

    monkeypatch.setattr(forests, "fit_forest", spy_fit_forest)
    offline.load_or_fit_forests(
        spark.range(50).selectExpr("id AS seq", *column_exprs),
        str(tmp_path),
        trees=1,
        depth=1,
    )
    assert [
        (was_cached, examples.storageLevel.useMemory) for examples, was_cached in calls
    ] == [(True, False)] * 2
