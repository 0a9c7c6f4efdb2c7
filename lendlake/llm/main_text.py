"""Extract the main text of web pages by removing boilerplate shared across a host's pages.

The token streams of a host's pages are concatenated into a suffix array. Adjacent suffixes share
long substrings, and those that occur on distinct pages form the host's template. The remaining text
is unique to its page and identifies the article element. Markup heuristics handle cases that
repetition cannot detect, such as a rotating ad or the menu of a single-page host.

Large hosts are indexed per shard. Shards exchange only anchors: substrings that start or end a
block, plus a one-in-eight hash sample of those inside a block. Selection depends only on content,
so every shard that contains an anchor reports it and the aggregated page counts are exact.
"""

from __future__ import annotations

import marshal
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendlake.llm.batches import (
    iter_rows,
    column,
    as_id_column,
    map_rows,
    as_utf8_column,
)
from lendlake.llm.html_blocks import Block, parse_html_blocks
from lendlake.llm.language import extract_host

SHARD_BYTES = 2**20

# Only the N largest hosts are sharded across tasks, which bounds the size of the broadcast table.
# Any other host makes up at most 1/N of the corpus and is processed in batches by a single task.
MAX_SHARDED_HOSTS = 2**18

# A host's substring counts are aggregated in at least MIN_BUCKETS hash buckets, each limited to
# about SHARDS_PER_BUCKET shards' worth of data.
MIN_BUCKETS = 32
SHARDS_PER_BUCKET = 8

# A substring's hash and page count. Hash 0 is the empty substring, which occurs on every page.
PAGE_COUNT_DTYPE = np.dtype([("hash", "<u8"), ("pages", "<u4")])
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

ANCHOR_SPACING = 8
PROSE_CHARS = 80

# A block is template text if it also occurs on this fraction of the host's pages, excluding
# duplicates of its own page. The higher threshold applies within the article body, where a repeated
# block may be a quotation.
TEMPLATE_SHARE = 0.005
SITE_WIDE_SHARE = 0.6

_RESULT_SCHEMA = (
    "page_id long, url string, text string, repeated_chars long, marked_chars long"
)


def extract_main_text(
    pages_df: DataFrame,
    min_repeat_tokens: int = 8,
    shard_bytes: int = SHARD_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and removed character counts.

    The text consists of the article's blocks in page order, joined by blank lines.
    ``repeated_chars`` counts characters removed as the host's template, and ``marked_chars`` those
    removed based on markup alone. Hosts are hash-partitioned into shards of about ``shard_bytes``
    of HTML. Shard size does not affect the result, because repeats are counted over the whole host
    and matched across shards by a 64-bit hash.

    Null or empty pages produce empty text. Pages without a host are not compared with other pages.
    Duplicates and near-duplicates of an article all keep its text, and long pages are not
    truncated. Each input row, including duplicates, produces one output row, so empty input
    produces empty output. Other columns are ignored.
    """
    url = column(url_column).cast("string")
    pages_df = pages_df.select(
        extract_host(F.make_valid_utf8(url)).alias("host"),
        as_id_column(id_column).alias("page_id"),
        F.make_valid_utf8(url).alias("url"),
        as_utf8_column(html_column).alias("html"),
    ).withColumn("bytes", F.octet_length("html"))
    shard_counts_df = pages_df.groupBy("host").agg(
        F.ceil(F.sum("bytes") / shard_bytes).alias("shards")
    )
    large_hosts_df = (
        shard_counts_df.where("shards > 1")
        .orderBy(F.desc("shards"), "host")
        .limit(MAX_SHARDED_HOSTS)
    )
    page_hash = F.xxhash64("page_id", "url")
    shard = F.when(F.col("host").isNull(), page_hash).otherwise(
        F.pmod(page_hash, F.expr("nvl(shards, 1)"))
    )
    pages_df = pages_df.join(F.broadcast(large_hosts_df), "host", "left").withColumn(
        "shard", shard
    )

    def parse_pages(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *metadata, html in rows:
            yield *metadata, zlib.compress(
                marshal.dumps([tuple(x) for x in parse_html_blocks(html)]), 1
            )

    def count_anchors(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (host, shard, n_shards), group in groupby(rows, lambda row: row[:3]):
            if n_shards:
                counts = _merge_page_counts(
                    [index.tally() for _, _, index in index_batches(group)]
                )
                for bucket, bucket_counts in _split_counts_by_bucket(
                    counts, max(MIN_BUCKETS, n_shards // SHARDS_PER_BUCKET)
                ):
                    yield host, bucket, shard, _serialize_counts(bucket_counts)

    def extract_shard_text(shard: pa.Table, other_shard_counts: pa.Table) -> pa.Table:
        def iter_batches() -> Iterator[tuple]:
            return index_batches(iter_rows(shard.to_batches()))

        # Cache the index of a normal-sized shard. Index larger shards twice to limit memory use.
        cached_batches = (
            list(iter_batches())
            if pc.sum(shard["bytes"]).as_py() <= 2 * shard_bytes
            else None
        )
        local_counts = [
            index.tally() for _, _, index in cached_batches or iter_batches()
        ]
        totals = _merge_page_counts(
            [
                *local_counts,
                *map(_deserialize_counts, other_shard_counts["tally"].to_pylist()),
            ]
        )
        records = [
            dict(
                zip(
                    arrow_schema.names,
                    (
                        *row[4:6],
                        *_remove_boilerplate(blocks, support, totals["pages"][0]),
                    ),
                )
            )
            for rows, parsed_pages, index in cached_batches or iter_batches()
            for row, blocks, support in zip(
                rows, parsed_pages, index.block_support(totals)
            )
        ]
        return pa.Table.from_pylist(records, arrow_schema)

    def index_batches(rows: Iterable[tuple]) -> Iterator[tuple]:
        for batch in _batch_pages(rows, 2 * shard_bytes):
            parsed_pages = _deserialize_blocks(batch)
            yield batch, parsed_pages, SubstringIndex(parsed_pages, min_repeat_tokens)

    arrow_schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))
    parsed_df = map_rows(
        pages_df.select("host", "shard", "shards", "bytes", "page_id", "url", "html"),
        parse_pages,
        "host string, shard long, shards long, bytes int, page_id long, url string, blocks binary",
    ).repartition("host", "shard")
    anchor_counts_df = map_rows(
        parsed_df.sortWithinPartitions("host", "shard"),
        count_anchors,
        "host string, bucket long, shard long, tally binary",
    )
    other_shard_counts_df = map_rows(
        anchor_counts_df.repartition("host", "bucket").sortWithinPartitions(
            "host", "bucket"
        ),
        _count_pages_in_other_shards,
        "host string, shard long, tally binary",
    )
    cogrouped = parsed_df.groupBy("host", "shard").cogroup(
        other_shard_counts_df.groupBy("host", "shard")
    )
    return cogrouped.applyInArrow(extract_shard_text, _RESULT_SCHEMA)


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens, then by position, using prefix doubling.

    Return the suffix array and a mask of suffixes that differ from the previous one at that depth.
    """
    ranks, width = tokens.astype(np.int64) + 1, 1
    while True:
        step = min(width, depth - width)
        rank_pairs = ranks << 32
        rank_pairs[: len(ranks) - step] |= ranks[step:]
        order = np.argsort(rank_pairs, kind="stable" if width + step == depth else None)
        is_new_prefix = np.diff(rank_pairs[order], prepend=-1) != 0
        width += step
        if width == depth:
            return order, is_new_prefix
        ranks[order] = is_new_prefix.cumsum()


class SubstringIndex:
    """Index of the ``depth``-token anchor substrings in a batch of pages, with page counts."""

    def __init__(self, pages: list[list[Block]], depth: int) -> None:
        # A block's token stream is its tag, its words and an end marker; words never contain
        # whitespace. Each page ends with a unique separator sequence.
        streams = [
            text
            for page_idx, blocks in enumerate(pages)
            for text in (
                *(f"\n{x.tag} {x.text} \r" for x in blocks),
                _make_separator(page_idx, depth),
            )
        ]
        words = pc.split_pattern(pa.array(streams, pa.large_string()), " ")
        tokens = words.values.dictionary_encode()
        offsets = words.offsets.to_numpy()
        self._counts = np.array([len(blocks) + 1 for blocks in pages])
        block_ids = np.arange(len(streams)).repeat(np.diff(offsets))
        page_ids = np.arange(len(pages)).repeat(self._counts)[block_ids]

        order, is_new_prefix = build_suffix_array(tokens.indices.to_numpy(), depth)
        is_new_page = is_new_prefix | (np.diff(page_ids[order], prepend=-1) != 0)
        substring_ids = np.empty(len(order), np.int64)
        substring_ids[order] = is_new_prefix.cumsum() - 1
        page_counts = np.bincount(substring_ids[order[is_new_page]])

        page_ends = offsets[self._counts.cumsum() - 1]
        starts = np.flatnonzero(np.arange(len(order)) + depth <= page_ends[page_ids])
        first_block = block_ids[starts]
        last_block = block_ids[starts + depth - 1]
        starts_block = starts == offsets[first_block]
        ends_block = starts + depth == offsets[last_block + 1]
        hashes = _hashes(tokens, depth)[starts]
        is_anchor = (
            starts_block
            | ends_block
            | ((first_block == last_block) & (hashes >> 32 < 2**32 // ANCHOR_SPACING))
        )
        self._hashes = hashes[is_anchor]
        self._short = np.diff(offsets) < depth
        self._within = np.where(first_block == last_block, first_block, -1)[is_anchor]
        self._covered = (first_block + ~starts_block)[is_anchor], (
            last_block + ends_block
        )[is_anchor]
        unique_ids, first_indices = np.unique(
            substring_ids[starts[is_anchor]], return_index=True
        )
        self._distinct = self._hashes[first_indices], page_counts[unique_ids]

    def tally(self) -> np.ndarray:
        """Return page counts for the empty substring, followed by each distinct anchor."""
        counts = np.empty(len(self._distinct[0]) + 1, PAGE_COUNT_DTYPE)
        counts[0] = 0, len(self._counts)
        counts["hash"][1:], counts["pages"][1:] = self._distinct
        return counts

    def block_support(self, totals: np.ndarray) -> list[list[int]]:
        """Return how many pages each block occurs on, given the host's ``totals`` sorted by hash.

        A block's support is the lower median of its anchors' page counts. A block too short to
        contain an anchor uses the highest page count of any anchor that fully covers it.
        """
        page_counts = totals["pages"][
            np.searchsorted(totals["hash"], self._hashes)
        ].astype(np.int64)
        support, (start, end) = np.ones(len(self._short), np.int64), self._covered
        for step in range((end - start).max(initial=0)):
            np.maximum.at(
                support,
                (start + step)[start + step < end],
                page_counts[start + step < end],
            )

        sorted_pairs = np.sort((self._within << 32 | page_counts)[self._within >= 0])
        long_blocks = np.flatnonzero(~self._short)
        low, high = sorted_pairs.searchsorted(
            [long_blocks << 32, (long_blocks + 1) << 32]
        )
        support[long_blocks[low < high]] = (
            sorted_pairs[(low + high - 1)[low < high] // 2] & 0xFFFFFFFF
        )
        return [
            page_support[:-1].tolist()
            for page_support in np.split(support, self._counts.cumsum()[:-1])
        ]


def _hashes(tokens: pa.DictionaryArray, depth: int) -> np.ndarray:
    """Hash the ``depth``-token substring starting at each position."""
    vocabulary = tokens.dictionary.cast(pa.large_binary()).to_pylist()
    token_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    token_hashes = token_hashes[tokens.indices.to_numpy()]
    hashes = np.zeros(len(token_hashes) - depth + 1, np.uint64)
    for offset in range(depth):
        hashes = (
            hashes ^ token_hashes[offset : offset + len(hashes)]
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _merge_page_counts(partial_counts: list[np.ndarray]) -> np.ndarray:
    """Sum the partial page counts for each substring and return the totals sorted by hash."""
    all_counts = np.concatenate(partial_counts)
    _, first_indices, substring_ids = np.unique(
        all_counts["hash"], return_index=True, return_inverse=True
    )
    totals = all_counts[first_indices]
    totals["pages"] = np.bincount(substring_ids, all_counts["pages"])
    return totals


def _make_separator(number: int, depth: int) -> str:
    return " ".join([f"\t{number}"] * depth)


def _batch_pages(rows: Iterable[tuple], max_bytes: int) -> Iterator[list[tuple]]:
    """Yield a shard's pages in batches of up to ``max_bytes``, with at least one page per batch."""
    batch, batch_bytes = [], 0
    for row in rows:
        if batch and batch_bytes + row[3] > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(row)
        batch_bytes += row[3] + PROSE_CHARS
    if batch:
        yield batch


def _deserialize_blocks(batch: list[tuple]) -> list[list[Block]]:
    return [
        [Block(*x) for x in marshal.loads(zlib.decompress(row[6]))] for row in batch
    ]


def _split_counts_by_bucket(
    counts: np.ndarray, buckets: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash-partition substring counts, yielding the id and counts of each non-empty bucket."""
    bucket_ids = (counts["hash"] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket_ids)
    offsets = np.flatnonzero(np.diff(bucket_ids[order], prepend=-1))
    for start, end in pairwise([*offsets, len(order)]):
        yield int(bucket_ids[order[start]]), counts[order[start:end]]


def _serialize_counts(counts: np.ndarray) -> bytes:
    """Serialize hashes and page counts in a columnar layout so the small counts compress well."""
    return counts["hash"].tobytes() + counts["pages"].tobytes()


def _deserialize_counts(data: bytes) -> np.ndarray:
    counts = np.empty(len(data) // PAGE_COUNT_DTYPE.itemsize, PAGE_COUNT_DTYPE)
    counts["hash"] = np.frombuffer(data, PAGE_COUNT_DTYPE["hash"], len(counts))
    counts["pages"] = np.frombuffer(
        data, PAGE_COUNT_DTYPE["pages"], offset=counts["hash"].nbytes
    )
    return counts


def _count_pages_in_other_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
    """For each shard's anchors in a bucket, yield their page counts in the host's other shards."""
    for (host, _), group in groupby(rows, lambda row: row[:2]):
        shards, partial_counts = zip(
            *((row[2], _deserialize_counts(row[3])) for row in group)
        )
        totals = _merge_page_counts(list(partial_counts))
        hashes = totals["hash"].copy()
        for shard, counts in zip(shards, partial_counts):
            counts["pages"] = (
                totals["pages"][hashes.searchsorted(counts["hash"])] - counts["pages"]
            )
            if len(shared_counts := counts[counts["pages"] > 0]):
                yield host, shard, _serialize_counts(shared_counts)


def _remove_boilerplate(
    blocks: list[Block], support: list[int], n_pages: int
) -> tuple[str, int, int]:
    """Return the main text and the character counts removed as repeats and for other reasons."""

    def count_chars(indices: Iterable[int]) -> int:
        return sum(len(blocks[i].text) for i in indices)

    # Estimate the page's copy count: even its least repeated prose occurs on every duplicate.
    prose_support = (
        n
        for x, n in zip(blocks, support)
        if not x.furniture and len(x.text) >= PROSE_CHARS
    )
    n_copies = min(prose_support, default=1)
    repeated = {
        i for i, n in enumerate(support) if n - n_copies >= TEMPLATE_SHARE * n_pages
    }
    site_wide = {
        i for i in repeated if support[i] - n_copies >= SITE_WIDE_SHARE * n_pages
    }
    candidates = {i: x for i, x in enumerate(blocks) if not x.furniture}
    false_positive_hint = _find_false_positive_boilerplate(
        [x for i, x in candidates.items() if i not in repeated or x.articles]
    )
    content = {i for i, x in candidates.items() if x.hint in (0, false_positive_hint)}

    if article := _find_article_element(
        [blocks[i] for i in content - repeated or content]
    ):
        selected = {i for i in content if article in blocks[i].articles}
        selected |= {i for i in content - repeated if blocks[i].tag == "h1"}
    else:
        content = {
            i for i in content if 2 * blocks[i].link_chars <= len(blocks[i].text)
        }
        parent_tag_pairs = {
            (blocks[i].parent, blocks[i].tag) for i in content - repeated
        }
        selected = {
            i for i in content if (blocks[i].parent, blocks[i].tag) in parent_tag_pairs
        }
        selected -= {i for i in site_wide if blocks[i].tag != "p"}
        selected |= {i for i in content - site_wide if blocks[i].tag == "h1"}
        selected |= (content - site_wide) & set(
            range(min(selected, default=0), max(selected, default=0))
        )

    if 2 * count_chars(selected & site_wide) < count_chars(selected):
        selected -= site_wide
    removed = set(range(len(blocks))) - selected
    text = "\n\n".join(blocks[i].text for i in sorted(selected))
    return text, count_chars(removed & repeated), count_chars(removed - repeated)


def _find_false_positive_boilerplate(unique_blocks: list[Block]) -> int:
    """Return the element with a boilerplate-like name but most of the page's unique text, or 0."""
    if any(block.articles and not block.hint for block in unique_blocks):
        unique_blocks = [block for block in unique_blocks if block.articles]
    char_counts: Counter[int] = Counter()
    for block in unique_blocks:
        char_counts[block.hint] += max(len(block.text) - block.link_chars, 0)
    threshold = max(char_counts.total() // 2, PROSE_CHARS if char_counts[0] else 0)
    return next(
        (hint for hint, n_chars in char_counts.items() if n_chars > threshold), 0
    )


def _find_article_element(blocks: list[Block]) -> int | None:
    """Return the innermost article or main element with at least two thirds of the non-link text."""
    char_counts: Counter[int | None] = Counter()
    for block in blocks:
        for article in (None, *block.articles):
            char_counts[article] += max(len(block.text) - block.link_chars, 0)
    candidates = [
        x
        for x, n_chars in char_counts.items()
        if x and 3 * n_chars >= 2 * char_counts[None]
    ]
    return max(candidates, default=None)
