"""Extract article text from web pages by wrapper induction.

Each host's pages are hash-partitioned into cohorts of a few dozen. Every cohort induces its own wrapper from all its
pages, so a host of any size is distributed across the cluster and the HTML is shuffled only once. A cohort has too few
samples of a rare layout, so a first pass counts line digests per host and gives each cohort the list of its lines that
belong to the host-wide template.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from levybook.llm.batches import limit_arrow_batch_size
from levybook.llm.tables import (
    Store,
    materialize_for_application,
    read_corpus,
    workspace,
)
from levybook.llm.wrappers import (
    CONSTANT_SHARE,
    MIN_PAGES_FOR_BLOCKS,
    article_digest,
    digest_page_lines,
    parse_page,
    read_article,
    annotate_pages,
)
from levybook.operators.skew import broadcast_or_salted_join, salted_join

COHORT_PAGES = 32
# Flush an output batch once it reaches about this many characters, or this many pages.
PART_CHARS, PART_PAGES = 8 << 20, 1000
HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"
LINE_TYPE = pa.struct(
    {name: pa.int64() for name in ("path", "filling", "text", "chars")}
)
DIGESTS_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "cohort": pa.int64(),
        "article": pa.int64(),
        "lines": pa.list_(LINE_TYPE),
    }
)
ARTICLES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)


def extract_main_text(
    pages: DataFrame, pages_per_cohort: int = COHORT_PAGES
) -> DataFrame:
    """Return `page_id`, `url` and the extracted article `text` for each row of `page_id`, `url` and `html`.

    The text excludes the site template, link lists, and anything marked up as a menu, header, footer, sidebar, notice,
    advert, form or comment. Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. The result is deterministic regardless of partitioning.

    Null or empty HTML produces empty text, and pages are never truncated. Pages without a URL count as one host. A
    host's only page, or a page that is entirely template, is extracted from its markup alone. Null ids and duplicate
    rows are preserved, but each article counts once for wrapper induction. Other columns are ignored. Empty input
    produces empty output.
    """
    pages = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
        F.make_valid_utf8(F.coalesce("html", F.lit(""))).alias("html"),
        F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), HOST_PATTERN, 1).alias(
            "host"
        ),
    )
    large_hosts = (
        pages.groupBy("host")
        .agg(F.ceil(F.count("*") / pages_per_cohort).alias("cohorts"))
        .where("cohorts > 1")
    )
    bucketed = broadcast_or_salted_join(
        pages, *materialize_for_application(large_hosts, "hosts"), ["host"]
    )
    bucketed = bucketed.withColumn(
        "cohort", F.expr("pmod(xxhash64(page_id, url, html), nvl(cohorts, 1))")
    )
    digests = limit_arrow_batch_size(
        bucketed.select("host", "cohort", "html")
    ).mapInArrow(_digest_pages, from_arrow_schema(DIGESTS_SCHEMA))
    page_cols = {
        "page": F.xxhash64("lines"),
        "page_chars": F.expr("aggregate(lines.chars, 0L, (a, b) -> a + b)"),
    }
    with workspace(pages.sparkSession, "lines") as store:
        lines = store(digests.withColumns(page_cols)).rows.select(
            "host", "cohort", "article", *page_cols, F.inline("lines")
        )
        matched = broadcast_or_salted_join(
            lines, *store(_find_template_lines(lines, store)), ["path", "text"], "inner"
        )
        template_lines = materialize_for_application(
            matched.select("host", "cohort", "path", "text").distinct(), "standing"
        ).rows

    combined = bucketed.unionByName(template_lines, allowMissingColumns=True)
    ordered = combined.repartition("host", "cohort").sortWithinPartitions(
        "host", "cohort", "page_id", "url", "html"
    )
    return ordered.select(
        "host", "cohort", "page_id", "url", "html", "path", "text"
    ).mapInArrow(_extract_article_batches, "page_id bigint, url string, text string")


def wrapper_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the article from every crawled page as plain text."""
    articles = extract_main_text(read_corpus(spark, tables_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def _find_template_lines(lines: DataFrame, store: Store) -> DataFrame:
    """Return the `path` and `text` digests of lines that belong to a host-wide template."""
    distinct_lines = store(
        lines.select("article", "path", "filling", "text", "chars").distinct()
    ).rows
    article_count = F.count_distinct("article").alias("pages")
    is_frequent = F.col("pages") >= MIN_PAGES_FOR_BLOCKS

    def find_frequent(*keys: str) -> DataFrame:
        return (
            distinct_lines.groupBy("path", *keys)
            .agg(article_count, F.sum("chars").alias("chars"))
            .where(is_frequent)
        )

    path_stats = store(find_frequent().toDF("path", "path_pages", "path_chars"))

    def find_near_constant(*keys: str) -> DataFrame:
        joined = broadcast_or_salted_join(
            find_frequent(*keys), *path_stats, ["path"], "inner"
        )
        return joined.where(F.col("pages") >= CONSTANT_SHARE * F.col("path_pages"))

    # If recurring lines make up most of a variable slot, its pages are near-duplicates of one article.
    is_minority = 2 * F.sum("chars").over(Window.partitionBy("path")) < F.col(
        "path_chars"
    )
    recurring_lines = (
        find_near_constant("text")
        .withColumn("is_minor", is_minority)
        .where("is_minor")
        .select("path", "text")
    )
    candidates = store(
        find_near_constant("filling", "text")
        .select("path", "text")
        .union(recurring_lines)
        .distinct()
    )

    # Pages with little besides candidate lines are also near-duplicates (e.g. recrawls), so don't count as evidence.
    matched = broadcast_or_salted_join(
        lines.drop("host", "cohort"), *candidates, ["path", "text"], "inner"
    ).distinct()
    by_page = matched.groupBy("page", "page_chars", "article").agg(
        F.sum("chars").alias("chars"),
        F.collect_set(F.struct("path", "text")).alias("lines"),
    )
    evidence = by_page.where(
        F.col("chars") < CONSTANT_SHARE * F.col("page_chars")
    ).select("article", F.inline("lines"))
    return (
        evidence.groupBy("path", "text")
        .agg(article_count)
        .where(is_frequent)
        .drop("pages")
    )


def _digest_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = (
            (host, cohort, parse_page(html))
            for host, cohort, html in _iter_rows([batch])
        )
        rows = (
            (host, cohort, article_digest(tree), digest_page_lines(tree, host))
            for host, cohort, tree in trees
        )
        yield from _to_record_batches(rows, DIGESTS_SCHEMA)


def _extract_article_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for (host, _), cohort_rows in groupby(_iter_rows(batches), itemgetter(0, 1)):
        yield from _to_record_batches(
            _extract_cohort_articles(host, cohort_rows), ARTICLES_SCHEMA
        )


def _extract_cohort_articles(host: str, rows: Iterable[tuple]) -> Iterator[tuple]:
    """Extract one cohort's articles from rows that each hold either a page or a template line.

    `annotate_pages` consumes all rows before yielding the first page, so the template lines are complete by then.
    """
    template_lines = set()

    def iter_pages() -> Iterator[tuple]:
        for *_, page_id, url, html, path, text in rows:
            if path is None:
                yield (page_id, url), html
            else:
                template_lines.add((path, text))

    return (
        (*key, read_article(page, host, template_lines))
        for key, page in annotate_pages(iter_pages())
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches, estimating each row's size from the length of its last field."""
    buffer, buffered_size = [], 0
    for row in rows:
        buffer.append(row)
        buffered_size += len(row[-1])
        if buffered_size >= PART_CHARS or len(buffer) >= PART_PAGES:
            yield pa.record_batch(list(zip(*buffer)), schema)
            buffer, buffered_size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema)
