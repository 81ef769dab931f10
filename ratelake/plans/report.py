"""Market exploration report, written as one Parquet directory per result."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.analytics import exploration
from ratelake.session import create_scratch_folder

_PARALLEL_WRITES = 6


def write_report(
    spark: SparkSession, table: str, day: date, output_path: str
) -> DataFrame:
    """Write the exploration report for the refined table `table`, ranking coins on `day`.

    Writes `preview`, `profile`, `cohort`, four rankings, five series and `daily_return`, each to
    `<output_path>/<name>/ranking_day=<day>`, so a rerun overwrites only its own partitions. The
    history is scanned once for all series and returns. Returns the last ten results, read back
    as rows of `section`, `date`, `coin_name` and `value`.
    """
    refined_df = spark.table(table)

    def write_result(name: str, df: DataFrame) -> DataFrame:
        path = f"{output_path}/{name}/ranking_day={day}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    overview = {
        "preview": exploration.preview(refined_df),
        "profile": exploration.profile(refined_df),
    }
    rankings = {
        name: rank(refined_df, day) for name, rank in exploration.RANKINGS.items()
    }
    with create_scratch_folder(spark) as scratch, ThreadPoolExecutor(
        _PARALLEL_WRITES
    ) as pool:
        futures = {
            name: pool.submit(write_result, name, df)
            for name, df in (overview | rankings).items()
        }

        # Collect the ten coin names so Spark can skip row groups through predicate pushdown.
        cohort = [
            row[0]
            for row in write_result(
                "cohort", exploration.cohort(refined_df, day)
            ).collect()
        ]
        tracked_df = scratch.keep(
            exploration.filter_by_coins(refined_df, [*cohort, *exploration.WATCHLIST])
        )
        cohort_df = exploration.filter_by_coins(tracked_df, cohort)
        time_series = {
            f"series_{measure}": exploration.select_series(cohort_df, measure)
            for measure in exploration.series_measures()
        }
        time_series["daily_return"] = exploration.daily_return(tracked_df)
        futures |= {
            name: pool.submit(write_result, name, df)
            for name, df in time_series.items()
        }
        results = {name: future.result() for name, future in futures.items()}

    def build_section(name: str) -> DataFrame:
        df = results[name]
        return df.select(
            F.lit(name).alias("section"),
            F.lit(day).alias("date") if name in rankings else "date",
            "coin_name",
            F.col(df.columns[-1]).alias("value"),
        )

    return reduce(DataFrame.unionByName, map(build_section, [*rankings, *time_series]))
