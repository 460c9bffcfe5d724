"""Source and sink configuration for the processor, set in code or loaded from environment variables."""

import os
from collections.abc import Mapping
from dataclasses import dataclass

# The environment variable and the type of each setting.
ENV_VARS = {
    "home": ("LOGWEIR_HOME", str),
    "topic_path": ("LOGWEIR_TOPIC_PATH", str),
    "tables_path": ("LOGWEIR_TABLES_PATH", str),
    "progress_path": ("LOGWEIR_PROGRESS_PATH", str),
    "brokers": ("KAFKA_BOOTSTRAP_SERVERS", str),
    "topic": ("KAFKA_TOPIC", str),
    "search_nodes": ("ES_NODES", str),
    "search_port": ("ES_PORT", int),
    "request_index": ("ES_INDEX", str),
    "alert_index": ("ES_ALERT_INDEX", str),
    "max_clock_lead_seconds": ("LOGWEIR_MAX_CLOCK_LEAD", int),
    "trigger_seconds": ("LOGWEIR_TRIGGER_SECONDS", int),
    "max_messages_per_batch": ("LOGWEIR_MAX_BATCH", int),
}


@dataclass(frozen=True)
class Settings:
    """Processor settings. The defaults are file-based and require neither Kafka nor Elasticsearch.

    Attributes:
        home: Root directory for the topic, tables and checkpoints. Defaults to the processor's `default_home`.
        topic_path: Source path for Parquet messages stored outside `home`.
        tables_path: Output directory for the sinks. Defaults to `home`.
        progress_path: Checkpoint directory. Defaults to `home`.
        brokers: Kafka bootstrap servers. If set, `topic` on this cluster is the source.
        search_nodes: Elasticsearch nodes. If set, output goes to `request_index` and `alert_index` instead of tables.
        max_clock_lead_seconds: Maximum clock skew. Flood counts exclude requests dated further ahead of their arrival.
        trigger_seconds: Micro-batch trigger interval when the processor runs continuously.
        max_messages_per_batch: Maximum number of Kafka messages per micro-batch.
    """

    home: str | None = None
    topic_path: str | None = None
    tables_path: str | None = None
    progress_path: str | None = None
    brokers: str | None = None
    topic: str = "weblogs"
    search_nodes: str | None = None
    search_port: int = 9200
    request_index: str = "weblogs"
    alert_index: str = "security_alerts"
    max_clock_lead_seconds: int | None = None
    trigger_seconds: int = 5
    max_messages_per_batch: int | None = None

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> "Settings":
        """Load settings from environment variables, using defaults for any that are unset or empty."""
        raw_settings = {
            name: (environment.get(env_var), value_type)
            for name, (env_var, value_type) in ENV_VARS.items()
        }
        return cls(
            **{
                name: value_type(value)
                for name, (value, value_type) in raw_settings.items()
                if value
            }
        )
