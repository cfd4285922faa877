"""Analysis of the book catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.books import author_keys, valid_year_or_null, primary_author
from feedhouse.operators.ranking import first_per_key, top_n
from feedhouse.session import checkpoint

AVAILABILITY_FLAGS = ("public_scan", "has_fulltext")
DESCRIBED_MEASURES = ("edition_count", "first_publish_year")


def by_decade(books: DataFrame) -> DataFrame:
    """Count books per decade of first publication, in chronological order. Unknown years are excluded."""
    year = F.col("first_publish_year")
    decades = books.filter(year > 0).groupBy((year - year % 10).alias("decade"))
    return decades.agg(F.count("*").alias("total_books")).orderBy("decade")


def top_books(books: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top rows by edition count. Works staged more than once are not deduplicated."""
    ranked = top_n(books, [F.desc_nulls_last("edition_count"), "id"], limit)
    return ranked.select(
        "place", "id", "title", "subject", "edition_count", "first_publish_year"
    )


def top_authors(books: DataFrame, limit: int = 15) -> DataFrame:
    """Return the most frequent primary authors. Pre-aggregates by author list so each list is parsed only once."""
    list_counts = books.groupBy("authors").agg(F.count("*").alias("rows"))
    author = F.explode(F.array_compact(F.array(primary_author(F.col("authors")))))
    author_counts = list_counts.select(author.alias("primary_author"), "rows")
    totals = author_counts.groupBy("primary_author").agg(
        F.sum("rows").alias("total_books")
    )
    return top_n(totals, [F.desc("total_books"), "primary_author"], limit)


def year_range_aggregates() -> list[Column]:
    """Return min, max and mean aggregates of the first publication year, ignoring unknown years."""
    year = valid_year_or_null(F.col("first_publish_year"))
    return [
        F.min(year).alias("earliest_year"),
        F.max(year).alias("latest_year"),
        F.avg(year).alias("mean_year"),
    ]


def summary(books: DataFrame) -> DataFrame:
    """Return one row of book, subject and primary author counts, plus availability and publication year statistics."""

    def build_availability_aggregates(flag: str, prefix: str) -> list[Column]:
        percentage = F.try_divide(F.count_if(flag) * 100.0, F.count(flag))
        return [
            F.count_if(flag).alias(f"{prefix}_books"),
            percentage.alias(f"{prefix}_pct"),
        ]

    return books.withColumn("author", primary_author(F.col("authors"))).agg(
        F.count("*").alias("total_books"),
        F.count_distinct("subject").alias("subjects"),
        F.count_distinct("author").alias("authors"),
        *build_availability_aggregates("has_fulltext", "fulltext"),
        *build_availability_aggregates("public_scan", "public"),
        *year_range_aggregates(),
    )


def author_catalogue(books: DataFrame) -> DataFrame:
    """Return work counts, subject count and the range of first publication years for each author key.

    A work's authors and year come from its latest row. Its subjects come from all of its rows.
    """
    works = first_per_key(
        books, ["olid"], [F.desc_nulls_last("_extracted_at"), F.desc("id")]
    ).select(
        "olid",
        valid_year_or_null(F.col("first_publish_year")).alias("year"),
        author_keys(F.col("authors")).alias("keys"),
    )
    work_authors = checkpoint(
        works.select(
            "olid",
            "year",
            F.get("keys", 0).alias("first_key"),
            F.explode(F.array_distinct(F.array_compact("keys"))).alias("author_key"),
        )
    )
    work_subjects = (
        books.filter(F.col("subject").isNotNull()).select("olid", "subject").distinct()
    )
    author_subjects = (
        work_authors.join(work_subjects, "olid")
        .select("author_key", "subject")
        .distinct()
    )
    return (
        work_authors.unionByName(author_subjects, allowMissingColumns=True)
        .groupBy("author_key")
        .agg(
            F.count("olid").alias("works"),
            F.count_if(F.col("first_key") == F.col("author_key")).alias(
                "first_author_works"
            ),
            F.count("subject").alias("subjects"),
            F.min("year").alias("earliest_year"),
            F.max("year").alias("latest_year"),
        )
    )
