"""Formatting of ranked lists as human-readable text reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmkin.functions.text import format_report_line


def content_lines(recommendations: DataFrame) -> DataFrame:
    """Return ``(visitor_id, position, line)`` describing each visitor's movies in catalog order."""
    position = F.row_number().over(Window.partitionBy("visitor_id").orderBy("line_id"))
    line = format_report_line("movie_id", "title", "genres")
    return recommendations.select(
        "visitor_id", position.alias("position"), line.alias("line")
    )


def title_lines(recommendations: DataFrame) -> DataFrame:
    """Return ``(user_id, position, line)`` for each ranked title, falling back to the movie ID."""
    line = F.coalesce("title", F.format_string("(movie %d)", "movie_id"))
    return recommendations.select(
        "user_id", F.col("rank").alias("position"), line.alias("line")
    )


def format_with_headings(
    lines: DataFrame, owner_col: str, heading_template: str
) -> DataFrame:
    """Return a single text column with each owner's lines grouped in order under a heading.

    ``heading_template`` must contain one ``%d`` placeholder for the owner ID.
    """
    heading = F.when(
        F.col("position") == 1, F.format_string(heading_template, owner_col)
    )
    return (
        lines.repartition(owner_col)
        .select(
            owner_col,
            "position",
            F.posexplode(F.array(heading, "line")).alias("part", "line"),
        )
        .filter("line IS NOT NULL")
        .sortWithinPartitions(owner_col, "position", "part")
        .select("line")
    )
