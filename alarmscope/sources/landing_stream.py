"""A stream of the files directly in a landing folder, whatever their names.

Spark's own file stream passes over names that begin with ``_`` or ``.``. This source lists the
folder itself and keeps a ledger: each time it finds new files, it writes their paths to
the next numbered page there. A stream's position is the number of its last page, so a restart
goes on after it, and a file is read once however old it is and whenever it appears. Files
are read by the tasks, one at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import datetime, timezone

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from alarmscope.session import hadoop_path, open_path
from alarmscope.sources.tables import LANDING_SCHEMA


class LandingFile(InputPartition):
    def __init__(self, uri: str) -> None:
        self.uri = uri


class LandingReader(DataSourceStreamReader):
    def __init__(self, directory: str, ledger: str, max_files: int | None) -> None:
        self.directory, self.ledger, self.max_files = directory, ledger, max_files
        self.taken: set[str] | None = None
        self.last = 0

    def _page(self, number: int) -> str:
        return f"{self.ledger}/{number:012d}.json"

    def _read_page(self, number: int) -> list[str]:
        store, path = open_path(self._page(number))
        with store.open_input_file(path) as page:
            return json.loads(page.read())

    def _open_ledger(self) -> None:
        """Learn which files earlier runs took."""
        store, path = open_path(self.ledger)
        pages = store.get_file_info(fs.FileSelector(path, allow_not_found=True))
        numbers = sorted(int(p.base_name.removesuffix(".json")) for p in pages if p.base_name[0].isdigit() and p.base_name.endswith(".json"))
        self.taken = {name for number in numbers for name in self._read_page(number)}
        self.last = numbers[-1] if numbers else 0

    def initialOffset(self) -> dict:
        return {"page": 0}

    def latestOffset(self) -> dict:
        if self.taken is None:
            self._open_ledger()
        store, path = open_path(self.directory)
        found = [(f.mtime_ns or 0, f.base_name) for f in store.get_file_info(fs.FileSelector(path)) if f.type == fs.FileType.File]
        new = [name for _, name in sorted(found) if name not in self.taken][:self.max_files]
        if new:
            ledger, page = open_path(self._page(self.last + 1))
            ledger.create_dir(page.rsplit("/", 1)[0])
            # A page appears under its name only when it is whole.
            with ledger.open_output_stream(f"{page}.part") as out:
                out.write(json.dumps(new).encode())
            ledger.move(f"{page}.part", page)
            self.taken.update(new)
            self.last += 1
        return {"page": self.last}

    def partitions(self, start: dict, end: dict) -> list[LandingFile]:
        pages = range(start["page"] + 1, end["page"] + 1)
        return [LandingFile(f"{self.directory}/{name}") for number in pages for name in self._read_page(number)]

    def read(self, partition: LandingFile) -> Iterator[tuple]:
        store, path = open_path(partition.uri)
        info = store.get_file_info(path)
        with store.open_input_file(path) as source:
            text = source.read().decode(errors="replace")
        yield partition.uri, datetime.fromtimestamp((info.mtime_ns or 0) / 1e9, timezone.utc), info.size, text


class LandingSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "landing_files"

    def schema(self) -> str:
        return LANDING_SCHEMA

    def streamReader(self, schema) -> LandingReader:
        limit = self.options.get("maxFiles")
        return LandingReader(self.options["path"], self.options["ledger"], int(limit) if limit else None)


def watch_landing(spark: SparkSession, directory: str, ledger: str, max_files: int | None = None) -> DataFrame:
    """A stream of (path, modified_at, length, content) of the files directly in ``directory``, each read once.

    ``ledger`` is a folder of this stream's own. ``max_files`` limits how many files one batch takes. A file
    must be complete when it appears, so writers move it into the folder.
    """
    spark.dataSource.register(LandingSource)
    store, path = hadoop_path(spark, directory)
    reader = spark.readStream.format("landing_files").option("ledger", ledger).option("path", store.makeQualified(path).toString())
    return (reader.option("maxFiles", max_files) if max_files else reader).load()
