"""Write job results to an output folder."""

import re
from dataclasses import dataclass

from pyspark.ml.util import MLWriter
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from termtrail.errors import InvalidInputError
from termtrail.sources import files

# Always overwrite the entire output and write a _SUCCESS marker, regardless of cluster defaults.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
# Patterns for the non-hidden entries in a folder written by Spark.
_TABLE_ENTRY_PATTERN = r"part-.*|\w+=.*"
_MODEL_ENTRY_PATTERN = "data|metadata|treesMetadata"

# Output paths written by this process. Only these may be discarded.
_written_in_this_run: set[str] = set()


@dataclass(frozen=True)
class Output:
    """An output folder with one named subfolder per result. A rerun overwrites only that result.

    To prevent data loss from a mistyped path, the root folder is never cleared, and subfolders that
    contain anything other than Spark output are never overwritten.
    """

    folder: str

    def path(self, name: str) -> str:
        return files.join(self.folder, name)

    def table(self, name: str, df: DataFrame, **options) -> DataFrame:
        """Write ``df`` as Parquet and read it back."""
        self._writer(name, df).options(**options).parquet(self.path(name))
        _written_in_this_run.add(self.path(name))
        return df.sparkSession.read.schema(df.schema).parquet(
            files.escape_glob(self.path(name))
        )

    def json(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as UTF-8 JSON Lines, without escaping accented characters, and read it back."""
        self._writer(name, df).json(self.path(name))
        return df.sparkSession.read.schema(df.schema).json(
            files.escape_glob(self.path(name))
        )

    def text(self, name: str, df: DataFrame) -> None:
        """Write a single column of text, one line per row."""
        self._writer(name, df).text(self.path(name))

    def csv(
        self,
        name: str,
        df: DataFrame,
        partition_by: tuple[str, ...] = (),
        quote_all: bool = True,
        **options,
    ) -> None:
        """Write UTF-8 CSV with headers, quoting all fields or only as needed, so that text is preserved exactly."""
        self._writer(name, df).partitionBy(*partition_by).options(**options).csv(
            self.path(name),
            header=True,
            escape='"',
            quoteAll=quote_all,
            lineSep="\n",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def model(self, name: str, writer: MLWriter) -> None:
        """Save a Spark ML tree ensemble."""
        self._check_replaceable(writer.sparkSession, name, _MODEL_ENTRY_PATTERN)
        writer.overwrite().save(self.path(name))
        _written_in_this_run.add(self.path(name))

    def discard(self, spark: SparkSession, name: str) -> None:
        """Delete a table or model, but only if it was written by this run."""
        if self.path(name) in _written_in_this_run:
            _written_in_this_run.remove(self.path(name))
            fs, hadoop_path = files.resolve_hadoop_path(spark, self.path(name))
            fs.delete(hadoop_path, True)

    def _writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        self._check_replaceable(df.sparkSession, name, _TABLE_ENTRY_PATTERN)
        return df.write.mode("overwrite").options(**_WRITE_OPTIONS)

    def _check_replaceable(
        self, spark: SparkSession, name: str, allowed_pattern: str
    ) -> None:
        for entry in files.glob_paths(spark, self.path(name), "[!_.]*"):
            entry_name = entry.rpartition("/")[2]
            if not re.fullmatch(allowed_pattern, entry_name):
                raise InvalidInputError(
                    f"Not replacing {self.path(name)}: {entry_name} is no job's output"
                )
