"""Test scratch storage cleanup."""

from ratelake.plans.lake import Lake
from ratelake.session import materialize, scratch_scope
from ratelake.sources import files
from tests.builders import GOLDEN, make_refined_df


def test_scratch_scope_cleans_up_only_its_own_directories_and_lakes(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_files = files.list_input_files(materialize(outer_df))
        lake = Lake.scratch(spark)
        lake.refined_rates.replace(make_refined_df(spark, GOLDEN))
        assert spark.catalog.databaseExists(f"{lake.prefix}refined")
    assert not any(files.exists(spark, path) for path in [*scoped_files, lake.root])
    assert not spark.catalog.databaseExists(f"{lake.prefix}refined")
    assert outer_df.count() == 3
