"""Compaction for tables that gain a folder with every commit."""

import re

from pyspark.sql.functions import regexp_extract

from backtrail.sources.store import Store

MAX_FOLDERS = 8


def compact(store: Store) -> None:
    """Merge the newest folders of every partition that has more than `MAX_FOLDERS`.

    A folder is only merged with at least as many commits as it already contains, so each row is
    rewritten a logarithmic number of times.
    """
    for table in store.tables():
        folders_by_partition = {
            partition: store.paths(table, [partition])
            for partition in store.parts(table)
        }
        folders_to_merge = {
            partition: _select_folders_to_merge(folders)
            for partition, folders in folders_by_partition.items()
            if len(folders) > MAX_FOLDERS
        }
        if not folders_to_merge:
            continue
        paths = [path for folders in folders_to_merge.values() for path in folders]
        df = store.spark.read.schema(store.read(table, []).schema).parquet(*paths)
        partition_value = regexp_extract("_metadata.file_path", "=([^/=]*)/[^/]*$", 1)
        with store.commit() as commit:
            for partition, folders in folders_to_merge.items():
                commit.drop_newest(table, partition, len(folders))
            commit.append(
                table, df, None if "" in folders_to_merge else partition_value
            )


def _select_folders_to_merge(paths: list[str]) -> list[str]:
    versions = [0, *(int(re.findall(r"/v(\d+)-", path)[-1]) for path in paths)]
    for i in range(len(paths) - 1):
        if versions[i + 1] - versions[i] <= versions[-1] - versions[i + 1]:
            return paths[i:]
    return paths[-2:]
