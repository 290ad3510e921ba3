"""Course sections, their instructors and grade counts.

Joins follow the keys section_uuid and instructor_id. Teaching rows may repeat and may name
instructors or sections that are not listed; the placeholder instructor STAFF is a hot key
holding about a tenth of all teachings, which adaptive execution splits at join time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.fuzzy import near_words
from tabwright.operators.ranking import top_k
from tabwright.sources import read_table

LETTER_COUNTS = ["a_count", "ab_count", "b_count", "bc_count", "c_count", "d_count", "f_count"]


def graded_count():
    """Students with a letter grade: the sum of the seven letter-grade counts."""
    total = F.col(LETTER_COUNTS[0])
    for c in LETTER_COUNTS[1:]:
        total = total + F.col(c)
    return total


def _teachings(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "teachings").select("instructor_id", "section_uuid").distinct()


def course_grade_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each section with each of its instructors (or one row with none), course, term and graded count."""
    sections = read_table(spark, base_dir, "sections").select(
        "section_uuid", "course_name", "term_code", "section_type", "facility_code",
        graded_count().alias("graded"))
    names = read_table(spark, base_dir, "instructors").select(
        F.col("id").alias("instructor_id"), F.rtrim("name").alias("instructor_name"))
    rows = sections.join(_teachings(spark, base_dir), "section_uuid", "left")
    out = rows.join(names, "instructor_id", "left")
    return out.select("section_uuid", "instructor_id", "instructor_name", "course_name",
                      "term_code", "section_type", "facility_code", "graded")


COURSE_GRADE_REPORT_SQL = """
SELECT s.section_uuid, t.instructor_id, rtrim(i.name, ' ') AS instructor_name, s.course_name,
       s.term_code, s.section_type, s.facility_code,
       s.a_count + s.ab_count + s.b_count + s.bc_count + s.c_count + s.d_count + s.f_count AS graded
FROM sections s
LEFT JOIN (SELECT DISTINCT instructor_id, section_uuid FROM teachings) t
  ON s.section_uuid = t.section_uuid
LEFT JOIN instructors i ON i.id = t.instructor_id
"""


def course_fail_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 course offerings with the most F grades, with fail rate among graded students."""
    sections = read_table(spark, base_dir, "sections")
    per = sections.groupBy("course_offering_uuid").agg(
        F.min("course_name").alias("course_name"),
        F.sum("f_count").alias("f_total"),
        F.sum(graded_count()).alias("graded"))
    per = per.withColumn("fail_rate", F.when(F.col("graded") > 0,
                                             F.col("f_total") / F.col("graded")))
    ranked = top_k(per, 20, [F.desc("f_total"), F.asc("course_offering_uuid")])
    return ranked.select(F.col("rank").cast("int"), "course_offering_uuid", "course_name",
                         "f_total", "graded", "fail_rate")


COURSE_FAIL_RANKING_SQL = """
WITH per AS (
  SELECT course_offering_uuid, min(course_name) AS course_name, sum(f_count) AS f_total,
         sum(a_count + ab_count + b_count + bc_count + c_count + d_count + f_count) AS graded
  FROM sections GROUP BY course_offering_uuid)
SELECT CAST(row_number() OVER (ORDER BY f_total DESC, course_offering_uuid) AS INTEGER) AS rank,
       course_offering_uuid, course_name, f_total, graded,
       CASE WHEN graded > 0 THEN f_total / graded END AS fail_rate
FROM per ORDER BY f_total DESC, course_offering_uuid LIMIT 20
"""


def instructor_grade_ranking(spark: SparkSession, base_dir: str, min_sections: int = 5,
                             k: int = 10) -> DataFrame:
    """Listed instructors with at least ``min_sections`` sections, ranked by share of A grades."""
    sections = read_table(spark, base_dir, "sections").select(
        "section_uuid", "a_count", graded_count().alias("graded"))
    names = read_table(spark, base_dir, "instructors").select(
        F.col("id").alias("instructor_id"), F.rtrim("name").alias("name"))
    taught = _teachings(spark, base_dir).join(sections, "section_uuid").join(names, "instructor_id")
    per = taught.groupBy("instructor_id", "name").agg(
        F.count_distinct("section_uuid").alias("sections"),
        F.sum("a_count").alias("_a"), F.sum("graded").alias("_g"))
    per = (per.where(F.col("sections") >= min_sections)
           .withColumn("a_share", F.when(F.col("_g") > 0, F.col("_a") / F.col("_g"))))
    ranked = top_k(per, k, [F.desc_nulls_last("a_share"), F.asc("instructor_id")])
    return ranked.select(F.col("rank").cast("int"), "instructor_id", "name", "sections", "a_share")


INSTRUCTOR_GRADE_RANKING_SQL = """
WITH taught AS (
  SELECT t.instructor_id, rtrim(i.name, ' ') AS name, s.section_uuid, s.a_count,
         s.a_count + s.ab_count + s.b_count + s.bc_count + s.c_count + s.d_count + s.f_count AS g
  FROM (SELECT DISTINCT instructor_id, section_uuid FROM teachings) t
  JOIN sections s ON s.section_uuid = t.section_uuid
  JOIN instructors i ON i.id = t.instructor_id),
per AS (
  SELECT instructor_id, name, count(DISTINCT section_uuid) AS sections,
         CASE WHEN sum(g) > 0 THEN sum(a_count) / sum(g) END AS a_share
  FROM taught GROUP BY instructor_id, name HAVING count(DISTINCT section_uuid) >= 5)
SELECT CAST(row_number() OVER (ORDER BY a_share DESC NULLS LAST, instructor_id) AS INTEGER) AS rank,
       instructor_id, name, sections, a_share
FROM per ORDER BY a_share DESC NULLS LAST, instructor_id LIMIT 10
"""


def sections_without_instructor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sections that no teaching row names, whether or not its instructor is listed."""
    sections = read_table(spark, base_dir, "sections")
    teachings = read_table(spark, base_dir, "teachings").select("section_uuid")
    return (sections.join(teachings, "section_uuid", "left_anti")
            .select("section_uuid", "course_name", "term_code", "section_type"))


SECTIONS_WITHOUT_INSTRUCTOR_SQL = """
SELECT section_uuid, course_name, term_code, section_type FROM sections s
WHERE NOT EXISTS (SELECT 1 FROM teachings t WHERE t.section_uuid = s.section_uuid)
"""


def unlisted_instructors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instructor ids used in teachings but absent from the instructor list, with their sections."""
    teachings = read_table(spark, base_dir, "teachings")
    listed = read_table(spark, base_dir, "instructors").select(F.col("id").alias("instructor_id"))
    return (teachings.join(listed, "instructor_id", "left_anti")
            .groupBy("instructor_id").agg(F.count_distinct("section_uuid").alias("sections")))


UNLISTED_INSTRUCTORS_SQL = """
SELECT instructor_id, count(DISTINCT section_uuid) AS sections FROM teachings t
WHERE NOT EXISTS (SELECT 1 FROM instructors i WHERE i.id = t.instructor_id)
GROUP BY instructor_id
"""


def instructor_load_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every listed or assigned instructor id once, with name, distinct sections and listed flag."""
    loads = read_table(spark, base_dir, "teachings").groupBy("instructor_id").agg(
        F.count_distinct("section_uuid").alias("sections"))
    listed = read_table(spark, base_dir, "instructors").select(
        F.col("id").alias("instructor_id"), "name", F.lit(True).alias("_listed"))
    out = listed.join(loads, "instructor_id", "full")
    return out.select("instructor_id", "name",
                      F.coalesce("sections", F.lit(0).cast("bigint")).alias("sections"),
                      F.coalesce("_listed", F.lit(False)).alias("listed"))


INSTRUCTOR_LOAD_FULL_SQL = """
SELECT coalesce(i.id, l.instructor_id) AS instructor_id, i.name,
       coalesce(l.sections, 0) AS sections, i.id IS NOT NULL AS listed
FROM instructors i
FULL OUTER JOIN (SELECT instructor_id, count(DISTINCT section_uuid) AS sections
                 FROM teachings GROUP BY instructor_id) l
  ON i.id = l.instructor_id
"""


def term_section_type_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sections per term, one column per section type found in the data, plus the total.

    The type values are discovered with one extra distinct job, however many there are; sections
    without a type count under ``null``. A type with no section in a term is NULL.
    """
    sections = read_table(spark, base_dir, "sections").select(
        "term_code", F.coalesce("section_type", F.lit("null")).alias("section_type"))
    found = {r["section_type"] for r in sections.select("section_type").distinct().collect()}
    types = sorted(found, key=lambda t: (t != "null", t))
    wide = sections.groupBy("term_code").pivot("section_type", types).count()
    total = sum((F.coalesce(F.col(f"`{t}`"), F.lit(0)) for t in types), F.lit(0).cast("bigint"))
    return wide.withColumn("total", total)


TERM_SECTION_TYPE_PIVOT_SQL = """
SELECT term_code,
  nullif(count(*) FILTER (WHERE section_type = 'DIS'), 0) AS "DIS",
  nullif(count(*) FILTER (WHERE section_type = 'FLD'), 0) AS "FLD",
  nullif(count(*) FILTER (WHERE section_type = 'IND'), 0) AS "IND",
  nullif(count(*) FILTER (WHERE section_type = 'LAB'), 0) AS "LAB",
  nullif(count(*) FILTER (WHERE section_type = 'LEC'), 0) AS "LEC",
  nullif(count(*) FILTER (WHERE section_type = 'SEM'), 0) AS "SEM",
  count(*) AS total
FROM sections GROUP BY term_code
"""


def course_term_grade_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per term and subject: sections, graded students and the share of each letter grade among
    them (NULL when nobody was graded); one aggregate pass."""
    sections = read_table(spark, base_dir, "sections")
    aggs = [F.count(F.lit(1)).alias("sections"), F.sum(graded_count()).alias("graded")]
    aggs += [F.sum(c).alias(f"_{c}") for c in LETTER_COUNTS]
    per = sections.groupBy("term_code", "subject_code").agg(*aggs)
    shares = [F.when(F.col("graded") > 0, F.col(f"_{c}") / F.col("graded"))
              .alias(c.replace("_count", "_share")) for c in LETTER_COUNTS]
    return per.select("term_code", "subject_code", "sections", "graded", *shares)


COURSE_TERM_GRADE_DISTRIBUTION_SQL = """
SELECT term_code, subject_code, count(*) AS sections,
       sum(a_count + ab_count + b_count + bc_count + c_count + d_count + f_count) AS graded,
""" + ",\n".join(
    f"  CASE WHEN sum(a_count + ab_count + b_count + bc_count + c_count + d_count + f_count) > 0 "
    f"THEN sum({c}) / sum(a_count + ab_count + b_count + bc_count + c_count + d_count + f_count) "
    f"END AS {c.replace('_count', '_share')}" for c in LETTER_COUNTS) + """
FROM sections GROUP BY term_code, subject_code
"""


def repaired_names(typed: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each distinct ``typed`` name with its number of rows and the nearest name of the catalogue.

    ``typed`` and ``catalogue`` have one column each. Names that are in the catalogue match themselves
    and needn't be compared; the others match at fewer than five edits, ties to the smaller name.
    """
    names = catalogue.toDF("match").distinct()
    counts = typed.toDF("typed").groupBy("typed").agg(F.count(F.lit(1)).alias("sections"))
    unknown = counts.join(names, F.col("typed") == F.col("match"), "left_anti").select("typed")
    nearest = near_words(unknown, names, 5).groupBy("typed").agg(F.min(F.struct("distance", "match")).alias("nearest"))
    known = F.col("nearest").isNull() & F.col("match").isNotNull()
    return (counts.join(names, F.col("typed") == F.col("match"), "left").join(nearest, "typed", "left")
            .select("typed", "sections", F.coalesce("nearest.match", "match").alias("match"),
                    F.when(known, 0).otherwise(F.col("nearest.distance")).cast("int").alias("distance")))
