"""Elasticsearch indexes, as an alternative store for requests and alerts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.frames import conform_to_schema
from logweir.schemas import document_key
from logweir.sources.connectors import require_connector
from logweir.sources.versioned import BatchId

CONNECTOR = "org.elasticsearch.spark.sql"
PACKAGE = "org.elasticsearch:elasticsearch-spark-<your Spark line>_2.13:<your cluster's version>"
ID_FIELD = "document_id"

# Mapping type of each request and alert field. Only the user agent needs full-text search.
FIELD_TYPES = {
    "ip_address": "ip",
    "timestamp": "date",
    "http_method": "keyword",
    "endpoint": "keyword",
    "protocol": "keyword",
    "status_code": "integer",
    "response_size_bytes": "integer",
    "referer": "keyword",
    "user_agent": "text",
    "alert_type": "keyword",
    "attack_time": "date",
    "request_count": "integer",
}


def index_mapping(columns: StructType) -> dict:
    """Build the create-index request body for a request or alert schema.

    The client address may be a hostname or malformed. Such documents are still indexed, but not searchable by IP.
    """
    properties = {
        key: {"type": FIELD_TYPES[key]} for key in map(document_key, columns.names)
    }
    properties["ip_address"]["ignore_malformed"] = True
    return {"mappings": {"properties": properties}}


@dataclass(frozen=True)
class SearchIndex:
    """An Elasticsearch index. Requires the Elasticsearch Spark connector on the classpath.

    Document IDs are derived from `id_columns`, so a retry overwrites documents instead of duplicating them.
    """

    spark: SparkSession
    nodes: str
    port: int
    name: str
    columns: StructType
    id_columns: Sequence[str]

    def require_connector(self) -> None:
        """Raise a ValueError naming the package to install if the connector is missing."""
        require_connector(self.spark, CONNECTOR, PACKAGE)

    def options(self) -> dict[str, str]:
        """Return the connector options. Node discovery is disabled, as required behind a load balancer."""
        return {
            "es.nodes": self.nodes,
            "es.port": str(self.port),
            "es.nodes.wan.only": "true",
            "es.resource": self.name,
            "es.mapping.id": ID_FIELD,
            "es.mapping.exclude": ID_FIELD,
        }

    def read(self) -> DataFrame:
        """Read all documents, mapping their fields to the table column names."""
        self.require_connector()
        documents = self.spark.read.format(CONNECTOR).options(**self.options()).load()
        renamed_df = documents.withColumnsRenamed(
            {document_key(name): name for name in self.columns.names}
        )
        return conform_to_schema(renamed_df, self.columns)

    def append(self, rows: DataFrame) -> None:
        """Index a batch."""
        self._documents(rows).write.format(CONNECTOR).options(**self.options()).mode(
            "append"
        ).save()

    def take_batch(self, rows: DataFrame, batch_id: BatchId) -> None:
        """Index a micro-batch. Deterministic document IDs make retries idempotent."""
        self.append(rows)

    def _documents(self, rows: DataFrame) -> DataFrame:
        document_id = F.sha2(
            F.to_json(F.struct(*self.id_columns), {"timeZone": "UTC"}), 256
        ).alias(ID_FIELD)
        fields = [
            F.col(field.name).cast(field.dataType).alias(document_key(field.name))
            for field in self.columns
        ]
        return rows.select(*fields, document_id)
