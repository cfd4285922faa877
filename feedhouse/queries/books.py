"""Reports on the book catalogue."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.functions import books as book_fields
from feedhouse.operators import profiling
from feedhouse.plans import library, reports
from feedhouse.session import scratch_folder
from feedhouse.sources.datasets import read_table
from feedhouse.warehouse import views


def _books(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "books")


def books_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books per subject in descending order, with the earliest and latest year of first publication."""
    return views.BOOKS_BY_SUBJECT.over(_books(spark, data_dir))


BOOKS_BY_SUBJECT_SQL = """
    SELECT subject, count(*) AS total_books, min(first_publish_year) AS earliest_published,
           max(first_publish_year) AS latest_published
    FROM books WHERE subject IS NOT NULL GROUP BY ALL
"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subject frequencies in descending order."""
    return profiling.value_counts(_books(spark, data_dir), "subject", "total_books")


VALUE_COUNTS_SQL = f"SELECT subject, total_books FROM ({BOOKS_BY_SUBJECT_SQL})"


def books_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books by decade of first publication."""
    return library.by_decade(_books(spark, data_dir))


BOOKS_BY_DECADE_SQL = """
    SELECT first_publish_year // 10 * 10 AS decade, count(*) AS total_books
    FROM books WHERE first_publish_year > 0 GROUP BY ALL
"""


def publication_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest, latest and mean year of first publication."""
    return _books(spark, data_dir).agg(*library.year_range_aggregates())


PUBLICATION_YEAR_RANGE_SQL = """
    SELECT min(first_publish_year) AS earliest_year, max(first_publish_year) AS latest_year,
           avg(first_publish_year) AS mean_year
    FROM books WHERE first_publish_year > 0
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the books table: row count, and each column's data type and non-null count."""
    return profiling.column_profile(_books(spark, data_dir))


COLUMN_PROFILE_SQL = """
    WITH described AS (SELECT *, row_number() OVER () AS ordinal FROM (DESCRIBE books))
    SELECT column_name, CAST(ordinal AS INTEGER) AS ordinal,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                            ELSE lower(split_part(column_type, ' ', 1)) END AS data_type,
           (SELECT count(*) FROM books) AS total_rows, non_null
    FROM described
    JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM books) ON COLUMNS(*) INTO NAME column_name VALUE non_null)
    USING (column_name)
"""


def flag_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of books for each value of the public scan and full text flags."""
    return profiling.flag_shares(
        _books(spark, data_dir), library.AVAILABILITY_FLAGS, "total_books"
    )


FLAG_SHARES_SQL = """
    SELECT flag, flag_value, count(*) AS total_books,
           100.0 * count(*) / sum(count(*)) OVER (PARTITION BY flag) AS share_pct
    FROM (UNPIVOT (SELECT public_scan, has_fulltext FROM books) ON COLUMNS(*) INTO NAME flag VALUE flag_value)
    GROUP BY flag, flag_value
"""


def primary_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each book's first author from its JSON author list."""
    author = book_fields.primary_author(F.col("authors"))
    return _books(spark, data_dir).select("id", "olid", author.alias("primary_author"))


PRIMARY_AUTHOR_SQL = """
    SELECT id, olid,
           CASE WHEN json_type(author, '$.name') = 'VARCHAR' THEN json_extract_string(author, '$.name')
                WHEN json_type(author) = 'OBJECT' AND NOT json_exists(author, '$.name') THEN 'Unknown'
           END AS primary_author
    FROM (SELECT id, olid, json_extract(if(json_valid(authors), authors, NULL), '$[0]') AS author FROM books)
"""


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 primary authors by book count."""
    return library.top_authors(_books(spark, data_dir))


TOP_AUTHORS_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, primary_author) AS INTEGER) AS place,
           primary_author, count(*) AS total_books
    FROM ({PRIMARY_AUTHOR_SQL}) WHERE primary_author IS NOT NULL GROUP BY primary_author QUALIFY place <= 15
"""


def top_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 staged books by edition count."""
    return library.top_books(_books(spark, data_dir))


TOP_BOOKS_SQL = """
    SELECT CAST(row_number() OVER (ORDER BY edition_count DESC NULLS LAST, id) AS INTEGER) AS place,
           id, title, subject, edition_count, first_publish_year
    FROM books QUALIFY place <= 15
"""


def author_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per author with work counts, subject count and publication year range."""
    return library.author_catalogue(_books(spark, data_dir))


AUTHOR_CATALOGUE_SQL = """
    WITH works AS (
        SELECT olid, if(first_publish_year > 0, first_publish_year, NULL) AS year,
               json_extract(if(json_valid(authors), authors, NULL), '$[*]') AS listed
        FROM books QUALIFY row_number() OVER (PARTITION BY olid ORDER BY _extracted_at DESC NULLS LAST, id DESC) = 1
    ), credits AS (
        SELECT olid, year, pos, json_extract_string(author, '$.key') AS author_key
        FROM (SELECT olid, year, unnest(listed) AS author, generate_subscripts(listed, 1) AS pos FROM works)
        WHERE json_type(author, '$.key') = 'VARCHAR'
    )
    SELECT author_key, count(DISTINCT olid) AS works, count(DISTINCT olid) FILTER (pos = 1) AS first_author_works,
           count(DISTINCT subject) AS subjects, min(year) AS earliest_year, max(year) AS latest_year
    FROM credits JOIN books USING (olid) GROUP BY ALL
"""


def library_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the library analysis tables and return the report summary."""
    return reports.library_report(
        partial(read_table, spark, data_dir), scratch_folder(spark, "library-report")
    )


LIBRARY_ANALYSIS_REPORT_SQL = f"""
    SELECT * FROM (
        SELECT count(*) AS total_books, count(DISTINCT subject) AS subjects, count(DISTINCT primary_author) AS authors,
               count(*) FILTER (has_fulltext) AS fulltext_books, 100 * avg(has_fulltext::INTEGER) AS fulltext_pct,
               count(*) FILTER (public_scan) AS public_books, 100 * avg(public_scan::INTEGER) AS public_pct
        FROM books JOIN ({PRIMARY_AUTHOR_SQL}) USING (id)
    ) POSITIONAL JOIN ({PUBLICATION_YEAR_RANGE_SQL})
"""
