"""Test exact, line-level and near-duplicate removal against brute-force implementations."""

from __future__ import annotations

import hashlib
import json
import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from lendlake.llm import jaccard_join, jobs
from lendlake.llm.hash_index import KEY_BITS, BucketDirectory, exact_duplicates
from lendlake.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from lendlake.llm.line_chunks import (
    build_line_chunks,
    remove_repeated_chunks,
    find_repeated_chunks,
)
from lendlake.runtime import SHUFFLE_CLEANUP_SETTING
from tests.comparing import assert_matches_sql


def test_directory_doubles_only_on_bucket_overflow():
    directory = BucketDirectory.grown(np.array([5, 5, 5, 30, 1, 1, 1, 1]), capacity=10)
    assert (directory.depth, directory.slots.tolist()) == (3, [0, 0, 1, 2, 3, 3, 3, 3])
    assert BucketDirectory.grown(np.zeros(16), capacity=10).buckets == 1


@pytest.mark.parametrize("key_bits", [2, KEY_BITS])
def test_groups_only_byte_identical_texts(documents, prose, tmp_path, key_bits):
    texts = [
        None,
        "",
        "é",
        "é",
        "a",
        "A",
        "a ",
        prose(40_000),
        *[prose(9) for _ in range(60)],
    ]
    rows = [(n, texts[n % len(texts)] if n % 3 else "hot") for n in range(400)]
    rows += [(500, "twice"), (500, "twice"), (None, "hot"), (None, "no id")]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    expected = [
        (
            doc_id,
            keep_id,
            len(ids),
            doc_id == keep_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for keep_id in [max(set(ids) - {None}, default=None)]
        for doc_id in ids
    ]
    index_dir = tmp_path / "index"
    actual = exact_duplicates(
        documents(rows), str(index_dir), bucket_bytes=1000, key_bits=key_bits
    )
    assert Counter(map(tuple, actual.collect())) == Counter(expected)

    directory = json.loads((index_dir / "_directory.json").read_text())
    buckets = [
        pq.read_table(path)["key"].to_numpy() for path in index_dir.glob("part-*")
    ]
    assert sum(map(len, buckets)) == len(groups) and len(buckets) > 1
    for keys in buckets:
        assert (
            len(
                {
                    directory["slots"][key >> KEY_BITS - directory["depth"]]
                    for key in keys
                }
            )
            <= 1
        )


def test_chunks_cover_text_and_are_shift_resistant(documents, prose):
    lines = [prose(5) for _ in range(60)]
    rows = [(0, "\n".join(lines)), (1, "\n".join(["new", "", "lines", *lines, ""]))]
    chunks = (
        build_line_chunks(documents(rows), spacing=1).orderBy("first_line").collect()
    )
    for doc_id, text in rows:
        doc_rows = [row for row in chunks if row.doc_id == doc_id]
        covered = {
            x
            for row in doc_rows
            for x in enumerate(row.chunk.split("\n"), row.first_line)
        }
        assert sorted(covered) == list(enumerate(text.split("\n")))
    assert min(row.n_lines for row in chunks) >= 2
    original, shifted = (
        [row.chunk for row in chunks if row.doc_id == n] for n in (0, 1)
    )
    assert len(original) > 10 and set(original) <= set(shifted)


def test_rolling_hash_boundaries_are_independent_of_offset(documents, prose):
    lines = [prose(9) for _ in range(400)]
    chunks = build_line_chunks(
        documents([(0, "\n".join(lines)), (1, "\n".join([prose(9), *lines]))])
    )
    ordered = chunks.orderBy("first_line").collect()
    original, shifted = (
        [row.chunk for row in ordered if row.doc_id == n] for n in (0, 1)
    )
    assert 70 < len(original) < 130 and original[1:] == shifted[1 - len(original) :]
    assert find_repeated_chunks(chunks).filter("whole").count() >= len(original) - 1


def brute_force_cuts(texts: dict, window: int = 2, min_chars: int = 40) -> dict:
    """Remove runs of lines already seen in full; return (text, removed line count) by doc ID."""
    cleaned, seen_text = {}, "\n"
    for doc_id, text in sorted(texts.items()):
        lines, removed = (text or "").split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + window, len(lines) + 1):
                run = "\n".join(lines[start:end])
                if f"\n{run}\n" not in seen_text:
                    break
                removed.update(range(start, end) if len(run) >= min_chars else ())
            seen_text += f"{lines[start]}\n"
        seen_text += "\0\n"
        cleaned[doc_id] = (
            "\n".join(x for n, x in enumerate(lines) if n not in removed),
            len(removed),
        )
    return cleaned


@pytest.mark.parametrize("words", [8, 1], ids=["long lines", "short lines"])
def test_short_repeated_passage_is_fully_removed_in_any_context(
    documents, prose, words
):
    rows, expected = [], []
    for n_lines in range(2, 7):
        passage = [prose(12), *(prose(words) for _ in range(n_lines - 1))]
        for n in range(12):
            prefix = [prose(8) for _ in range(n % 3)]
            suffix = [prose(8) for _ in range(n % 4)]
            rows.append((len(rows), "\n".join([*prefix, *passage, *suffix])))
            expected.append(
                ("\n".join([*prefix, *suffix]), n_lines) if n else (rows[-1][1], 0)
            )
    actual = remove_repeated_chunks(documents(rows)).orderBy("doc_id").collect()
    assert [(row.text, row.removed_lines) for row in actual] == expected


@pytest.mark.parametrize("window, min_chars", [(2, 40), (3, 12)])
def test_chunk_removal_matches_brute_force(documents, window, min_chars):
    rng = random.Random(5)
    lines = ["", "a", "é" * 9, "b" * 19, "c" * 20, "d" * 45]
    texts = {n: "\n".join(rng.choices(lines, k=rng.randrange(14))) for n in range(150)}
    texts |= {
        200: "\n" * 90,
        201: "\n".join(["e" * 30] * 3),
        202: "\n".join(["f" * 30] * 7),
    }
    actual = remove_repeated_chunks(
        documents(texts.items()), window, min_chars
    ).collect()
    expected = brute_force_cuts(texts, window, min_chars)
    assert {row.doc_id: (row.text, row.removed_lines) for row in actual} == expected


def test_keeps_only_first_occurrence_of_repeated_chunk(documents, prose):
    def make_lines(count: int) -> list[str]:
        return [prose(8) for _ in range(count)]

    passage, notice = make_lines(30), prose(12)
    texts = [
        [*make_lines(n % 5), *passage, *make_lines(3), notice, *make_lines(2)]
        for n in range(12)
    ]
    rows = dict(enumerate(map("\n".join, texts)))
    rows |= {
        20: rows[3],
        21: None,
        22: "",
        23: notice,
        24: "\n".join(make_lines(3000) + passage * 2),
    }
    df = documents([*rows.items(), (5, rows[5]), (None, rows[0])])

    expected = {doc_id: text for doc_id, (text, _) in brute_force_cuts(rows).items()}
    result = remove_repeated_chunks(df)
    assert result.columns == [*df.columns, "removed_lines"]
    actual = result.collect()
    assert len(actual) == len(rows) + 2 and {row["a.b"] for row in actual} == {"x"}
    for row in actual:
        unchanged = {None: rows[0], 21: None}
        assert row.text == (expected | unchanged)[row.doc_id]
    cleaned = {row.doc_id: row for row in actual}
    assert cleaned[0].text == rows[0] and cleaned[20].text == ""
    assert all(
        cleaned[n].removed_lines == 30 and notice in cleaned[n].text
        for n in range(1, 12)
    )


def brute_force_classes(rows, shingle_words: int, min_percent: int) -> set[tuple]:
    shingles = {}
    for doc_id, text in rows:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_words]) for start in starts
        }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for (a, x), (b, y) in combinations(shingles.items(), 2):
        if x and 100 * len(x & y) >= min_percent * (len(x) + len(y) - len(x & y)):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return {
        (doc_id, len(shingles[doc_id]), min(clusters[doc_id])) for doc_id in shingles
    }


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(
    "size, percent, limit", [(4, 85, None), (5, 80, 2500), (1, 50, 900)]
)
def test_clusters_match_brute_force(documents, prose, many_tasks, size, percent, limit):
    rng, passage = random.Random(3), prose(70)
    texts = [
        None,
        "",
        " \n",
        "a b",
        "A\tB ",
        "a b c",
        "É b",
        "é b",
        "a b",
        "x " * 500,
        "x " * 9,
    ]
    base_text, chain, long_text = prose(100), prose(120), prose(20_000)
    texts += [apply_random_edits(base_text, rng.randrange(4), rng) for _ in range(120)]
    texts += [chain := apply_random_edits(chain, 2, rng) for _ in range(60)]
    texts += [f"{passage} {prose(rng.randrange(1, 25))}" for _ in range(60)]
    texts += [
        long_text,
        apply_random_edits(long_text, 300, rng),
        apply_random_edits(long_text, 900, rng),
        *map(prose, range(40)),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    actual = cluster_near_duplicates(documents(rows), size, percent, limit).collect()
    assert len(actual) == len(rows)
    assert set(map(tuple, actual)) == brute_force_classes(rows, size, percent)


def test_finds_all_matches_among_many_templated_documents(documents, prose, many_tasks):
    rng, template = random.Random(4), prose(150)
    texts = [f"{template} {prose(20)}" for _ in range(200)]
    rows = list(
        enumerate([*texts, *(apply_random_edits(text, 1, rng) for text in texts[::10])])
    )
    actual = cluster_near_duplicates(
        documents(rows), 4, 85, region_shingles=10_000
    ).collect()
    assert set(map(tuple, actual)) == brute_force_classes(rows, 4, 85)


def test_texts_sharing_only_one_passage_are_not_paired(documents, prose, monkeypatch):
    # Every text has two versions. Its other words are frequent, so the shared passage looks rarest.
    rng = random.Random(5)
    passage = prose(80)
    words = prose(12).split()
    texts = [f"{passage} {' '.join(rng.choices(words, k=120))}" for _ in range(150)]
    rows = list(enumerate([*texts, *(f"{text} {words[0]}" for text in texts)]))
    original_tiles = jaccard_join._tiles
    row_counts = []

    def spy_tiles(*args):
        row_counts.append((tiled := original_tiles(*args)).count())
        return tiled

    monkeypatch.setattr(jaccard_join, "_tiles", spy_tiles)
    actual = cluster_near_duplicates(documents(rows), region_shingles=5000).collect()
    assert set(map(tuple, actual)) == brute_force_classes(rows, 5, 80)
    assert sum(row_counts) <= len(rows)


def test_replication_is_linear_in_number_of_earlier_versions(
    documents, prose, monkeypatch
):
    # Only each text's suffix remains. Doc 201 matches through a suffix alone; doc 200 has no match.
    body = prose(200)
    suffixes = [" ".join(f"own{n}-{i}" for i in range(8)) for n in range(201)]
    docs = documents([*enumerate(suffixes), (201, f"{suffixes[7]} more")])
    earlier_docs = documents(
        [(n, f"{body} {suffix}") for n, suffix in enumerate(suffixes[:200])]
    )
    original_tiles = jaccard_join._tiles
    row_counts = []

    def spy_tiles(*args):
        row_counts.append((tiled := original_tiles(*args)).count())
        return tiled

    monkeypatch.setattr(jaccard_join, "_tiles", spy_tiles)
    deduplicated = drop_near_duplicates(
        docs, also_as=earlier_docs, region_shingles=500
    ).collect()
    assert sorted(row.doc_id for row in deduplicated) == [0, 200]
    assert sum(row_counts) <= 2 * earlier_docs.count()


def test_shuffle_files_of_completed_steps_are_cleaned_up(
    spark, documents, prose, monkeypatch
):
    body = prose(200)
    docs = documents([(n, f"{body} own{n}") for n in range(40)])
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def get_shuffle_ids() -> set[str]:
        files = (
            x for root in disk.localDirsString() for x in Path(root).glob("*/shuffle_*")
        )
        return {file.name.split("_")[1] for file in files}

    initial_ids = get_shuffle_ids()
    materialize = jaccard_join.materialize
    shuffle_counts = []
    steps = []

    def spy_materialize(step):
        # Keep a reference to each step so garbage collection cannot remove its shuffle files.
        steps.append(step)
        shuffle_counts.append(len(get_shuffle_ids() - initial_ids))
        return materialize(step)

    monkeypatch.setattr(jaccard_join, "materialize", spy_materialize)
    settings = spark.conf.getAll
    deduplicated = drop_near_duplicates(docs, region_shingles=500)
    assert len(shuffle_counts) > 8 and shuffle_counts[-1] <= 5
    assert [row.doc_id for row in deduplicated.collect()] == [0]
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == settings.get(
        SHUFFLE_CLEANUP_SETTING, "false"
    )


def test_task_compares_only_texts_sharing_a_rare_shingle(monkeypatch):
    shingles = [
        np.append(np.arange(80), 1000 * (n // 2 + 1) + np.arange(120))
        for n in range(600)
    ]
    original_compare = jaccard_join._Region._compare
    pair_counts = []

    def spy_compare(region, member, candidates):
        pair_counts.append(len(candidates))
        return original_compare(region, member, candidates)

    monkeypatch.setattr(jaccard_join._Region, "_compare", spy_compare)
    labels = jaccard_join._Region(shingles, 80).components()
    assert (labels[::2] == labels[1::2]).all() and len(set(labels)) == 300
    assert sum(pair_counts) < 20 * len(shingles)


def test_similarity_threshold_is_inclusive(documents):
    words = [f"w{n}" for n in range(100)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:85])), (3, " ".join(words[16:]))]
    actual = cluster_near_duplicates(
        documents(rows), shingle_words=1, min_percent=85
    ).collect()
    assert sorted(map(tuple, actual)) == [(1, 100, 1), (2, 85, 1), (3, 84, 3)]


def test_keeps_one_id_per_cluster(documents, prose):
    text = prose(200)
    df = documents(
        [(2, text), (2, text), (3, f"{text} x"), (None, text), (4, None), (5, None)]
    )
    deduplicated = drop_near_duplicates(df)
    assert deduplicated.columns == df.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == {
        2: 2,
        None: 1,
        4: 1,
        5: 1,
    }


@pytest.mark.parametrize("name", ["similar_documents", "duplicate_documents"])
def test_job_matches_reference_sql(spark, medium_dir, name):
    assert_matches_sql(getattr(jobs, name)(spark, medium_dir), medium_dir, name)


def test_line_dedup_job_keeps_all_documents_and_counts_removed_lines(spark, medium_dir):
    docs = jobs.read_corpus_table(spark, medium_dir, "documents")
    originals = dict(docs.select("doc_id", "text").collect())
    actual = jobs.documents_without_repeated_lines(spark, medium_dir).collect()
    assert len(actual) == len(originals) and any(row.removed_lines for row in actual)
    for row in actual:
        old = originals[row.doc_id].split("\n")
        new = row.text.split("\n") if row.text else []
        assert len(old) - len(new) == row.removed_lines and not Counter(new) - Counter(
            old
        )


@pytest.mark.parametrize(
    "run", [exact_duplicates, remove_repeated_chunks, drop_near_duplicates]
)
def test_empty_input_returns_no_rows(documents, run):
    assert run(documents([])).count() == 0
