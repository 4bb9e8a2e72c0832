"""Read the startup snapshot of the rule table."""

from pyspark.sql import DataFrame, SparkSession

from dimweave.schemas import RULE_FIELDS


def bind_rule_columns(df: DataFrame) -> DataFrame:
    """Map the first five columns to the rule fields by position, casting them to strings."""
    num_columns = len(df.columns)
    if num_columns < len(RULE_FIELDS):
        raise ValueError(
            f"a rule table needs {len(RULE_FIELDS)} columns, not {df.columns}"
        )
    positional_df = df.toDF(*(f"column_{index}" for index in range(num_columns)))
    return positional_df.selectExpr(
        *(f"string(column_{index}) AS {name}" for index, name in enumerate(RULE_FIELDS))
    )


def read_jdbc_rules(
    spark: SparkSession, url: str, table: str, **options: str
) -> DataFrame:
    """Read the rule table from its database. ``options`` are passed to Spark's JDBC source."""
    return bind_rule_columns(spark.read.jdbc(url, table, properties=options))
