"""Grade report: look up a letter grade for each grade average and keep two bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.sources.files import literal_table, read_csv_inferred

# The grade chart: grade average to letter grade.
GRADE_CHART = [(1.0, "F"), (1.5, "D"), (2.0, "C-"), (2.5, "C"), (3.0, "B"), (3.5, "B+"), (4.0, "A")]


def grade_chart(spark: SparkSession, chart=GRADE_CHART) -> DataFrame:
    return literal_table(spark, chart, "gpa double, letter_grade string")


def grade_report(students: DataFrame, chart: DataFrame, key_cols=("student_id",)) -> DataFrame:
    """Students joined to the chart on equal ``gpa``, keeping (3.0 < gpa < 4.5) or gpa = 1.0.

    Students without a chart entry drop out; the chart is a literal table of a
    handful of rows, so it is broadcast.  The band filter is pushed below the join.
    """
    band = ((F.col("gpa") > 3.0) & (F.col("gpa") < 4.5)) | (F.col("gpa") == 1.0)
    return (students.filter(band).join(F.broadcast(chart), "gpa", "inner")
            .select(*key_cols, "gpa", "letter_grade"))


def grade_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Students of the two grade bands, from header CSV with ``student_id`` and ``gpa``."""
    return grade_report(read_csv_inferred(spark, path), grade_chart(spark))
