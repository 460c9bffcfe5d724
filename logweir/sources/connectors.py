"""Availability check for optional Spark connectors, so jobs fail fast when one is missing."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def require_connector(spark: SparkSession, source: str, package: str) -> None:
    """Raise a ValueError naming the required Maven `package` if Spark cannot load the data source."""
    jvm_data_source = (
        spark.sparkContext._jvm.org.apache.spark.sql.execution.datasources.DataSource
    )
    try:
        jvm_data_source.lookupDataSource(
            source, spark._jsparkSession.sessionState().conf()
        )
    except (AnalysisException, Py4JJavaError):
        raise ValueError(
            f"the connector {source} is missing: start Spark with --packages {package}"
        ) from None
