"""Reader for a corpus directory with one Parquet file or directory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Corpus:
    """Reads `<folder>/<table>.parquet`. Tables may have more columns than those documented here."""

    spark: SparkSession
    folder: str

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table_name}.parquet")

    @property
    def documents(self) -> DataFrame:
        """Documents, with columns `doc_id` and `text`."""
        return self._read("documents")

    @property
    def pages(self) -> DataFrame:
        """Web pages, with columns `page_id`, `url` and `html`."""
        return self._read("pages")

    @property
    def labels(self) -> DataFrame:
        """Binary (0 or 1) `quality` and `toxic` labels by `doc_id`, for a subset of the documents."""
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Evaluation items that training data must not contain, with columns `item_id` and `text`."""
        return self._read("benchmark")
