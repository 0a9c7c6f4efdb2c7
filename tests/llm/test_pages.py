"""Tests for main-text extraction and language identification on synthetic pages and languages."""

from __future__ import annotations

import html
import os
import random
import re
from collections import Counter
from statistics import median_low
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendlake.llm import jobs, main_text
from lendlake.llm.html_blocks import parse_html_blocks
from lendlake.llm.language import (
    SUFFIX_WEIGHT,
    TRIGRAM_BITS,
    extract_declared_language,
    fit_trigrams,
    identify_languages,
)
from lendlake.llm.main_text import SubstringIndex, extract_main_text, build_suffix_array
from tests.tables import get_physical_plan

PAGES_SCHEMA = "page_id long, url string, html string"


def collect_extracted_pages(spark, rows, **options) -> dict:
    pages = spark.createDataFrame(rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS host", "1 AS text"
    )
    result = extract_main_text(pages, **options).collect()
    assert len(result) == len(rows)
    return {row.page_id: row for row in result}


@given(
    tokens=st.lists(st.integers(0, 2), min_size=9, max_size=60), depth=st.integers(1, 9)
)
def test_suffix_array_is_sorted_to_given_depth(tokens, depth):
    order, is_new_prefix = build_suffix_array(np.array(tokens), depth)
    assert order.tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i : i + depth]
    )
    prefixes = [tokens[i : i + depth] for i in order]
    assert is_new_prefix.tolist() == [
        a != b for a, b in zip([None, *prefixes], prefixes)
    ]


@given(
    st.lists(
        st.sampled_from(
            [*"<>/!&#;[-=\"' ap1", "<p>", "</p>", "<script>", "<![", "<li>"]
        )
    )
)
def test_parsed_blocks_are_non_empty_with_normalized_whitespace(parts):
    assert all(
        x.text == " ".join(x.text.split()) != ""
        for x in parse_html_blocks("".join(parts))
    )


def test_detects_unmarked_boilerplate_by_repetition(spark, prose):
    header = prose(12)
    sidebar = prose(40)
    footer = prose(20)
    bodies = [[prose(30), prose(3), prose(25)] for _ in range(40)]
    template = "<div>{}</div><div><p>{}<p>{}<p>{}</div><div>{}</div><div>{}</div>"
    rows = [
        (
            n,
            f"http://{'a' if n else 'other'}.example/{n}",
            template.format(header, *body, sidebar, footer),
        )
        for n, body in enumerate(bodies)
    ]
    rows += [(40, "http://A.example:80/copy", rows[1][2])]
    result = collect_extracted_pages(spark, rows, shard_bytes=12_000)
    expected = ["\n\n".join(body) for body in [*bodies[1:], bodies[1]]]
    assert [result[n].text for n in range(1, 41)] == expected
    assert (
        result[2].repeated_chars == len(header + sidebar + footer)
        and result[2].marked_chars == 0
    )
    assert sidebar in result[0].text


def test_keeps_quotations_and_removes_site_wide_notice(spark, prose):
    notice, quotation = prose(12), prose(30)
    bodies = [[prose(60), *[quotation] * (n < 4), prose(20)] for n in range(12)]
    rows = [
        (n, "http://a.example", f"<article><p>{'<p>'.join(body)}<p>{notice}</article>")
        for n, body in enumerate(bodies)
    ]
    result = collect_extracted_pages(spark, rows)
    assert [result[n].text for n in range(12)] == ["\n\n".join(body) for body in bodies]


@pytest.mark.parametrize("shard_bytes", [300, 4000])
def test_detects_rare_boilerplate_across_host_shards(spark, prose, shard_bytes):
    notice = prose(40)
    bodies = [prose(3000 if n == 0 else 60) for n in range(60)]
    footers = [f"<div>{notice} day{n}</div>" * (n % 20 == 0) for n in range(60)]
    rows = [
        (n, f"http://a.example/{n}", f"<p>{bodies[n]}</p>{footers[n]}")
        for n in range(60)
    ]
    rows += [(60, "http://b.example/", rows[20][2]), (61, None, rows[20][2])]
    result = collect_extracted_pages(spark, rows, shard_bytes=shard_bytes)
    assert [result[n].text for n in range(60)] == bodies
    assert result[0].repeated_chars == len(f"{notice} day0")
    assert notice in result[60].text and notice in result[61].text


def test_extraction_is_independent_of_shard_size(spark, prose):
    header = prose(6)
    notice = prose(12)
    quotation = prose(30)
    template = "<div>{}</div><article><p>{}<p>{}<p>{}</article>"
    texts = [
        template.format(header, prose(60), quotation * (n < 12), notice)
        for n in range(30)
    ]
    rows = [
        (n, "http://a.example", text) for n, text in enumerate([*texts, texts[0], None])
    ]
    rows += [(100 + n, "http://b.example", f"<p>{header}<p>{n}") for n in range(40)]
    baseline = collect_extracted_pages(spark, rows)
    assert quotation in baseline[1].text and notice not in baseline[1].text
    for shard_bytes in (1, 2200):
        assert collect_extracted_pages(spark, rows, shard_bytes=shard_bytes) == baseline


def test_extracts_standalone_page_using_markup_only(spark, prose):
    long_text = prose(50_000)
    page = f"""<html><head><title>Title</title><style>p{{}}</style><script>"</p>x"</script>
        <body class="has-sidebar"><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
        <div class="cookie-notice">We use cookies</div><div class="with-sidebar"><main>
        <article><header><h1>Caf&eacute; &amp;  <b>b</b>ar</h1></header><!-- <p>no</p> -->
        <p>One<br>two\n three&#33;<div class=ad>Buy</div><ul><li>a<li>b</ul><p hidden>no<p>{long_text}
        <form><label>Mail</label></form></article><section id="comments"><article><p>{long_text} too
        </article></section></main></div><aside>More</aside><footer>Legal"""
    rows = [
        (1, None, page),
        (2, "x", None),
        (3, "", ""),
        (None, "x", "plain"),
        (4, "x", "<nav>a"),
    ]
    result = collect_extracted_pages(spark, [*rows, rows[0]])
    assert result[1].text == f"Café & bar\n\nOne two three!\n\na\n\nb\n\n{long_text}"
    assert [result[n].text for n in (2, 3, None, 4)] == ["", "", "plain", ""]
    assert collect_extracted_pages(spark, []) == {}


@settings(deadline=None)
@given(
    st.lists(st.lists(st.text("ab", min_size=1, max_size=7), max_size=5), min_size=2)
)
def test_block_support_across_shards_matches_brute_force(paragraphs):
    pages = [
        parse_html_blocks("".join(f"<p>{' '.join(x)}" for x in page))
        for page in paragraphs
    ]
    streams = ["".join(f"<{x}>" for x in page) for page in paragraphs]
    depth = 5

    def brute_force_support(stream: str, start: int, end: int) -> int:
        windows = {i: stream[i : i + depth] for i in range(len(stream) - depth + 1)}
        counts = {
            i: sum(window in other for other in streams)
            for i, window in windows.items()
        }
        if end - start >= depth:
            return median_low(counts[i] for i in range(start, end - depth + 1))
        anchors = [
            i for i, window in windows.items() if window[0] == "<" or window[-1] == ">"
        ]
        return max((counts[i] for i in anchors if end - depth <= i <= start), default=1)

    with patch.object(main_text, "ANCHOR_SPACING", 1):
        shards = [SubstringIndex(pages[:1], depth), SubstringIndex(pages[1:], depth)]
    totals = main_text._merge_page_counts([shard.tally() for shard in shards])
    expected = [
        [brute_force_support(x, *block.span()) for block in re.finditer("<.*?>", x)]
        for x in streams
    ]
    assert [
        page for shard in shards for page in shard.block_support(totals)
    ] == expected


def test_boilerplate_class_keywords_do_not_remove_article_text(spark, prose):
    text, comment_text = prose(40), prose(200)
    pages = [
        f'<article class="post category-social"><p>{text}</article>',
        f'<article class="post social"><p>{text}<div class="ad">Buy</div></article>',
        f'<div class="content has-sidebar"><article><p>{text}</article></div>',
        f'<div class="sidebar-left"><p>{text}</div><div class="sidebar">{prose(9)}</div>',
        f"<form><nav>Home</nav><article><p>{text}</article></form>",
        f'<p>{text}<ul class="commentList"><li>{comment_text}</ul><div><span class="ad">Buy</span>',
        '<li>market <span class="share-price">42</span> up',
    ]
    result = collect_extracted_pages(
        spark, [(n, None, page) for n, page in enumerate(pages)]
    )
    assert [result[n].text for n in range(len(pages))] == [text] * 6 + ["market 42 up"]


def test_preserves_near_duplicates_and_shared_prefixes_for_any_host_size(spark, prose):
    rows, expected = [], []
    for size, tag in ((2, "p"), (2, "div"), (7, "p"), (8, "p"), (50, "p"), (50, "div")):
        shared = [prose(30) for _ in range(5)]
        notice = f"<{tag}>{prose(9)}</{tag}>" * (size > 2)
        for n in range(size):
            body = [*shared, prose(30)] if n < 2 else [prose(30), prose(30)]
            page = "".join(f"<{tag}>{text}</{tag}>" for text in body) + notice
            rows.append((len(rows), f"http://{tag}{size}.example", page))
            expected.append("\n\n".join(body))
    result = collect_extracted_pages(spark, rows)
    assert [result[n].text for n in range(len(rows))] == expected


def extract_article_text(page: str) -> str:
    article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = (
        html.unescape(re.sub("<.*?>", "", x)).split() for x in re.split("<p>", article)
    )
    return "\n\n".join(" ".join(words) for words in blocks if words)


def test_extraction_job_returns_each_article(spark, medium_dir):
    pages = dict(
        jobs.read_corpus_table(spark, medium_dir, "pages")
        .select("page_id", "html")
        .collect()
    )
    for row in jobs.page_texts(spark, medium_dir).collect():
        assert (row.text, row.n_chars) == (
            extract_article_text(pages.pop(row.page_id)),
            len(row.text),
        )
    assert not pages


def test_pages_are_parsed_and_shuffled_once(spark, small_dir):
    texts = extract_main_text(
        jobs.read_corpus_table(spark, small_dir, "pages"), shard_bytes=5000
    )
    texts.collect()
    plan = get_physical_plan(texts).partition("Initial Plan")[0]
    assert plan.count("MapInArrow task(host") == 3 and "ReusedExchange" in plan


def test_removes_host_boilerplate_without_semantic_markup(spark):
    pages = jobs.read_corpus_table(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "pages"
    )
    generic_html = F.regexp_replace(
        "html", r"<(/?)(?:article|div|footer|nav)\b[^>]*>", "<$1div>"
    )
    result = dict(
        extract_main_text(pages.withColumn("html", generic_html))[
            ["page_id", "text"]
        ].collect()
    )
    boilerplate_counts = Counter()
    retained_counts = Counter()
    n_intact = 0
    for page in pages.collect():
        article, retained_blocks = extract_article_text(page.html), result[
            page.page_id
        ].split("\n\n")
        n_intact += article in result[page.page_id]
        for text in {
            x.text for x in parse_html_blocks(page.html) if x.text not in article
        }:
            if len(text.split()) >= 6:
                boilerplate_counts[page.url.split("/")[2].lower(), text] += 1
                retained_counts[page.url.split("/")[2].lower(), text] += (
                    text in retained_blocks
                )
    repeated = [block for block, n_pages in boilerplate_counts.items() if n_pages > 2]
    assert n_intact == len(result) and len(repeated) > 300
    assert sum(map(retained_counts.get, repeated)) <= 0.05 * sum(
        map(boilerplate_counts.get, repeated)
    )


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    docs = jobs.read_corpus_table(spark, medium_dir, "documents")
    model = fit_trigrams(docs.filter("doc_id % 2 = 0"), rows_per_language=30)
    held_out = docs.filter("doc_id % 2 = 1")
    predictions = identify_languages(held_out, model, ["lang"], address_column="source")
    accuracy, acceptance_rate = predictions.selectExpr(
        "avg(int(lang = language))", "avg(int(accepted))"
    ).first()
    assert accuracy > 0.98 and acceptance_rate > 0.99


@pytest.fixture
def model(spark, prose):
    """Fit a trigram model on two languages whose only shared word is "mmm"."""
    rows = [
        ("de", prose(500, "abcde")),
        ("FR", prose(500, "rstuv")),
        (None, "x"),
        ("fr", None),
    ]
    rows += [("de", "mmm " * 20), ("fr", "mmm " * 20)]
    return fit_trigrams(spark.createDataFrame(rows, "lang string, text string"))


def test_each_metadata_signal_resolves_ambiguous_text(spark, model, prose):
    rows = [
        (f"{n}", prose(20, "abcde"), "http://one.north.example/", None)
        for n in range(30)
    ]
    rows += [
        (f"{n}", prose(20, "rstuv"), "two.south.example", None) for n in range(30, 60)
    ]
    rows += [
        ("host de", "mmm", "https://user@ONE.north.example:8/a", None),
        ("host fr", "mmm", "two.south.example", None),
        ("domain fr", "mmm", "new.south.example", None),
        ("suffix de", "mmm", "http://new.de", None),
        ("suffix fr", "mmm", "http://new.fr", None),
        ("declared de", "mmm", None, '<html class="x" LANG="de-AT">'),
        ("declared fr", "mmm", None, "<html xml:lang=fr>"),
        ("text fr", prose(2000, "rstuv"), "one.north.example", "<html lang='de'>"),
        ("null und", None, "one.north.example", "<html lang=de>"),
        ("digits und", "12 + 30 = 42", None, None),
        (
            "script und",
            "Это написано на совсем другом языке и другими буквами",
            "new.de",
            None,
        ),
    ]
    docs = spark.createDataFrame(
        rows, "name string, text string, url string, host string"
    )
    docs = docs.withColumn("markup", extract_declared_language(F.col("host")))
    predictions = identify_languages(
        docs, model, ["name"], "text", "url", "markup"
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        if " " in row.name:
            assert (row.language, row.accepted) == (
                row.name.split()[1],
                "und" not in row.name,
            ), row


def test_model_without_labels_rejects_only_texts_without_letters(documents):
    docs = documents([(1, "some words"), (1, "some words"), (None, "")])
    model = fit_trigrams(docs.withColumn("lang", F.lit(None)))
    predictions = identify_languages(docs, model, ["doc_id"]).collect()
    assert sorted((row.accepted, row.language) for row in predictions) == [
        (False, "und"),
        *[(True, "und")] * 2,
    ]
    assert identify_languages(documents([]), model, ["doc_id"]).count() == 0


def test_posterior_matches_numpy_reference(spark, model):
    rng = random.Random(6)
    classes = np.array(["de", "fr", "und"])
    hosts = ["a.x.de", "b.x.de", "y.de", "a.z.org", "plain", None]
    texts = ["mmm", "mmm ab", "mmm rs", "abc rst", "mmm mmm de"]
    rows = [
        (n, *map(rng.choice, (texts, hosts, ["de", "fr", "xx", None])))
        for n in range(80)
    ]

    def normalize(values: np.ndarray) -> np.ndarray:
        return values / values.sum()

    def compute_text_posterior(text: str) -> np.ndarray:
        data = f" {text} ".replace(" ", "\0").encode()
        codes = [
            int.from_bytes(data[i - 1 : i + 2], "big") for i, x in enumerate(data) if x
        ]
        buckets = [code * 0x9E3779B1 % 2**32 >> 32 - TRIGRAM_BITS for code in codes]
        return normalize(
            np.exp([*model.weights[:, buckets].astype(float).sum(axis=1), 0])
        )

    def compute_posterior(
        n: int, text: str, host: str | None, declared: str | None
    ) -> np.ndarray:
        others = [(f".{x[2]}", compute_text_posterior(x[1])) for x in rows if x[0] != n]
        prior = normalize(sum(probs for _, probs in others) + 1)
        prior = normalize(prior + SUFFIX_WEIGHT * (classes == str(host).split(".")[-1]))
        for depth in range(1, host.count(".") + 2) if host else ():
            suffix = "." + ".".join(host.split(".")[-depth:])
            prior = normalize(
                10 * prior + sum(x for name, x in others if name.endswith(suffix))
            )
        return normalize(
            prior
            * np.where(classes == declared, 0.9, 0.05)
            * compute_text_posterior(text)
        )

    docs = spark.createDataFrame(
        rows, "n int, text string, url string, declared string"
    )
    for row in identify_languages(
        docs, model, ["n"], "text", "url", "declared"
    ).collect():
        expected = compute_posterior(*rows[row.n])
        assert row.language == classes[expected.argmax()]
        assert row.probability == pytest.approx(expected.max())


def test_breaks_language_ties_alphabetically(spark):
    docs = spark.createDataFrame(
        [("fr", "same"), ("de", "same")], "lang string, text string"
    )
    predictions = identify_languages(docs, fit_trigrams(docs), ["lang"]).collect()
    assert [row.language for row in predictions] == ["de", "de"]


def test_identifies_language_despite_wrong_or_missing_declaration(
    spark, small_dir, tmp_path
):
    pages = jobs.read_corpus_table(spark, small_dir, "pages")
    expected = dict(
        pages.select("page_id", extract_declared_language(F.col("html"))).collect()
    )
    html_tag = F.when(F.col("page_id") % 2 == 0, "<html>").otherwise('<html lang="fr">')
    pages = pages.withColumn(
        "html", F.regexp_replace("html", F.lit("<html[^>]*>"), html_tag)
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    jobs.read_corpus_table(spark, small_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions = jobs.page_languages(spark, str(tmp_path)).collect()
    assert {row.declared for row in predictions} == {None, "fr"}
    assert sum(
        row.language == expected[row.page_id] for row in predictions
    ) >= 0.95 * len(expected)
