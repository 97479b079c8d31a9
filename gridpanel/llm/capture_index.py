"""A two-level index from URLs to their captures in WARC files.

Captures are sorted by a reversed-host key, so that a site's pages are adjacent, and stored as CDX lines in
compressed blocks. A sparse directory holds each block's first key. A lookup is a binary search in the directory
followed by a range read of the candidate blocks. The directory is partitioned in the same way as the blocks, so a
task loads only the partitions that cover its keys.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache
from itertools import batched, chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.llm.batches import Batches, compute_task_count
from gridpanel.llm.members import MemberReader, MemberWriter, SharedFolder

# The fields of an index line after its key. The last three locate the record that holds the payload.
CAPTURE_FIELDS = {
    "url": "string",
    "record_type": "string",
    "digest": "string",
    "file": "string",
    "offset": "long",
    "length": "long",
    "payload_file": "string",
    "payload_offset": "long",
    "payload_length": "long",
}
LINES_PER_BLOCK = 1_000
LINES_PER_PART = 2_000_000

_PARTS_SCHEMA = "part long, first_key string, file string, directory_offset long, directory_length long"
_BLOCKS_SCHEMA = "file string, offset long, length long, prefixes array<string>"
_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?(\[[^\]]*\]|[^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"


def url_key(url: Column) -> Column:
    """The sort key of a URL: ``https://www.Example.org/a?y=1&x=2#top`` gives ``org,example)/a?x=2&y=1``."""
    port = F.regexp_replace(_extract_url_part(url, 2), "^:(80|443)?$", "")
    path = F.regexp_replace(_extract_url_part(url, 3), "^$", "/")
    query = F.array_join(F.sort_array(F.split(_extract_url_part(url, 4), "&")), "&")
    return F.concat(
        _reversed_host(url),
        port,
        F.lit(")"),
        path,
        F.regexp_replace(query, "^(?=.)", "?"),
    )


def escape_url(url: Column) -> Column:
    """Remove control characters, trim the URL and percent-encode its spaces, as a browser would."""
    return F.replace(
        F.trim(F.regexp_replace(url, r"[\x00-\x1F\x7F]", "")), F.lit(" "), F.lit("%20")
    )


def write_index(
    captures: DataFrame,
    num_captures: int,
    folder: str,
    lines_per_block: int = LINES_PER_BLOCK,
) -> None:
    """Write the capture index. The parts manifest is written last, and only the files it lists belong to the index.

    Range partitioning uses the whole line, including file and offset, so that a hot URL does not cause skew.
    """
    lines = captures.select(
        F.concat_ws(" ", url_key(F.col("url")), *CAPTURE_FIELDS).alias("line")
    )
    num_tasks = compute_task_count(
        captures.sparkSession,
        -(-num_captures // lines_per_block),
        max(1, LINES_PER_PART // lines_per_block),
    )
    sorted_lines = lines.repartitionByRange(num_tasks, "line").sortWithinPartitions(
        "line"
    )
    shared_folder = SharedFolder.of(captures.sparkSession, folder)
    parts = sorted_lines.mapInArrow(
        lambda batches: _write_part(batches, shared_folder, lines_per_block),
        _PARTS_SCHEMA,
    )
    parts.write.parquet(f"{folder}/parts")


def find_captures(urls: DataFrame, folder: str, match_type: str = "exact") -> DataFrame:
    """Return ``key`` and ``CAPTURE_FIELDS`` for the captures of each distinct ``url``, skipping unknown and null URLs.

    ``match_type`` is "exact" for the same key, "prefix" for keys that start with it, or "domain" for its host and all
    subdomains. A capture is returned once for each distinct key that matches it.
    """
    spark = urls.sparkSession
    url = F.col("url")
    shared_folder = SharedFolder.of(urls.sparkSession, folder)
    prefix_cols = {
        "exact": [F.concat(url_key(url), F.lit(" "))],
        "prefix": [url_key(url)],
        "domain": [
            F.concat(_reversed_host(url), F.lit(delimiter)) for delimiter in "),:"
        ],
    }[match_type]
    prefixes = (
        urls.where(url.isNotNull())
        .select(F.explode(F.array(*prefix_cols)).alias("prefix"))
        .distinct()
    )
    # Safe to collect: there is one row per task that wrote the index.
    parts = sorted(
        map(
            tuple, spark.read.schema(_PARTS_SCHEMA).parquet(f"{folder}/parts").collect()
        )
    )
    sorted_prefixes = prefixes.repartitionByRange("prefix").sortWithinPartitions(
        "prefix"
    )
    blocks = sorted_prefixes.mapInArrow(
        lambda batches: _search_directory(batches, shared_folder, parts), _BLOCKS_SCHEMA
    )
    repartitioned_blocks = blocks.repartition(
        max(1, len(parts)), "file", "offset", "prefixes"
    )
    fields = repartitioned_blocks.mapInArrow(
        lambda batches: _read_blocks(batches, shared_folder), "line string"
    ).select(F.split("line", " ").alias("fields"))
    schema = {"key": "string"} | CAPTURE_FIELDS
    return fields.select(
        *(
            F.col("fields")[i].cast(dtype).alias(name)
            for i, (name, dtype) in enumerate(schema.items())
        )
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.lower(escape_url(url)), _URL_PATTERN, group)


def _reversed_host(url: Column) -> Column:
    return F.array_join(
        F.reverse(F.array_remove(F.split(_extract_url_part(url, 1), r"\."), "")), ","
    )


def _write_part(
    batches: Batches, folder: SharedFolder, lines_per_block: int
) -> Batches:
    """Write sorted lines as blocks, followed by their directory as the file's last gzip member."""
    blocks = batched(
        chain.from_iterable(batch["line"].to_pylist() for batch in batches),
        lines_per_block,
    )
    if first_block := next(blocks, None):
        with MemberWriter(folder, ".cdx.gz", level=6) as writer:
            directory = []
            for block in chain([first_block], blocks):
                offset, length = writer.append(
                    "".join(f"{line}\n" for line in block).encode()
                )
                directory.append(f"{_extract_sort_key(block[0])}{offset} {length}\n")
            offset, length = writer.append("".join(directory).encode())
        row = {
            "part": TaskContext.get().partitionId(),
            "first_key": _extract_sort_key(first_block[0]),
            "file": writer.name,
        }
        yield pa.RecordBatch.from_pylist(
            [row | {"directory_offset": offset, "directory_length": length}]
        )


def _extract_sort_key(line: str) -> str:
    """Return a line's key, keeping the trailing space so that keys sort in the same order as lines."""
    return line[: line.index(" ") + 1]


def _find_prefix_range(keys: Sequence[str], prefix: str) -> range:
    return range(
        bisect_left(keys, prefix),
        bisect_right(keys, prefix, key=lambda key: key[: len(prefix)]),
    )


def _find_candidate_range(first_keys: Sequence[str], prefix: str) -> range:
    """Return the indices of the parts or blocks, given their first keys, that may contain a line with the prefix."""
    matching_range = _find_prefix_range(first_keys, prefix)
    return range(max(matching_range.start - 1, 0), matching_range.stop)


def _search_directory(
    batches: Batches, folder: SharedFolder, parts: list[tuple]
) -> Batches:
    part_keys = [first_key for _, first_key, *_ in parts]
    with MemberReader(folder) as reader:

        @lru_cache(maxsize=4)
        def load_directory(part_idx: int) -> tuple[list[str], list[tuple]]:
            *_, file, offset, length = parts[part_idx]
            lines = reader.read(file, offset, length).decode().split("\n")[:-1]
            return list(map(_extract_sort_key, lines)), [
                (file, *map(int, line.split(" ")[1:])) for line in lines
            ]

        for batch in batches:
            prefixes_by_block = defaultdict(list)
            for prefix in batch["prefix"].to_pylist():
                for first_keys, block_locations in map(
                    load_directory, _find_candidate_range(part_keys, prefix)
                ):
                    for block_idx in _find_candidate_range(first_keys, prefix):
                        prefixes_by_block[block_locations[block_idx]].append(prefix)
            if prefixes_by_block:
                yield pa.record_batch(
                    [*zip(*prefixes_by_block), list(prefixes_by_block.values())],
                    ["file", "offset", "length", "prefixes"],
                )


def _read_blocks(batches: Batches, folder: SharedFolder) -> Batches:
    with MemberReader(folder) as reader:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            lines = (
                reader.read(block["file"], block["offset"], block["length"])
                .decode()
                .split("\n")[:-1]
            )
            matching_lines = [
                lines[i]
                for prefix in block["prefixes"]
                for i in _find_prefix_range(lines, prefix)
            ]
            yield pa.record_batch({"line": pa.array(matching_lines, pa.string())})
