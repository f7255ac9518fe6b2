"""Shared inputs of the jobs: the tables of one data folder, registry and catalog."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..functions import avro
from ..operators import ingest
from ..operators.catalog import Catalog, load_catalog
from ..session import stored, use_utc
from ..sources.tables import read_messages, read_table

# The one fixed reading schema that a plain (non-registry) decoder assumes.
FIXED_READING_SCHEMA = (
    '{"type": "record", "name": "Sensor", "namespace": "example.avro", "fields": ['
    '{"name": "name", "type": "string"}, '
    '{"name": "timestamp", "type": "string"}, '
    '{"name": "value", "type": "float"}]}'
)
FIXED_LAYOUT = avro.parse_record_schema(FIXED_READING_SCHEMA)


class Inputs:
    """Tables of one data folder, read lazily; the session is switched to UTC."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = use_utc(spark)
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def messages(self) -> DataFrame:
        return read_messages(self.spark, self.folder)

    def load_registry(self) -> ingest.Registry:
        """The schemas registered by now."""
        return ingest.load_registry(self.table("schema_versions"))

    @cached_property
    def registry(self) -> ingest.Registry:
        return self.load_registry()

    @cached_property
    def catalog(self) -> Catalog:
        return load_catalog(self.table("sensor_models"))

    def validated(self, columns, topics=None) -> DataFrame:
        return ingest.validate_frames(self.messages(), self.registry, columns, topics=topics)

    def readings(self, topics=None, extra=None) -> DataFrame:
        return ingest.readings(self.messages(), self.registry, topics, extra)

    def stored_readings(self, topics=None) -> DataFrame:
        """The readings as a stored table, for jobs that go through them more than once: their
        messages are decoded once."""
        return stored(self.readings(topics), "readings")

    def decoded_records(self, topics=None) -> DataFrame:
        return ingest.decoded_records(self.messages(), self.registry, topics)

    def devices(self) -> DataFrame:
        return self.table("devices")
