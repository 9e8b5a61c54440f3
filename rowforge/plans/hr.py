"""Jobs over the HR extract (``employees``) and its ``departments`` lookup.

The extract repeats some rows verbatim; rows equal in ``emp_id`` are copies.  Jobs that count or rank people
first collapse them with :func:`unique_employees` (a map-side-combined de-duplication on ``emp_id``); jobs
that republish rows keep every row.  Every function takes ``(spark, tables_dir)`` plus its parameters.

Department groups are few and may each hold a large share of the rows, so per-department values are
computed as aggregates (combined before the shuffle) and joined back, never as windows partitioned by
department.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.functions.dates import parse_date
from rowforge.functions.masking import mask_email as mask_email_expr
from rowforge.functions.masking import mask_middle
from rowforge.functions.text import collapse_whitespace, tidy_text
from rowforge.operators.aggregates import count_by_month, count_distinct_both, duplicate_keys, with_group_count
from rowforge.operators.dedup import keep_first, surplus_rows
from rowforge.operators.hierarchy import chain_depth, descendant_totals
from rowforge.operators.keys import join_back
from rowforge.operators.ordered import with_positions
from rowforge.operators.ranking import (
    dense_ranked,
    median_rows,
    nth_highest,
    nth_largest_value,
    nth_row,
    second_highest_value,
    top_per_group,
)
from rowforge.operators.quality import check_table, enforce_checks
from rowforge.operators.quality import count_nulls as count_nulls_op
from rowforge.operators.quality import null_profile as null_profile_op
from rowforge.operators.relations import above_group_average, exceeds_parent, referenced_parents
from rowforge.operators.sets import stack_by_name
from rowforge.session import run_dir
from rowforge.sources.sinks import write_ordered, write_table
from rowforge.sources.tables import read_table

EMPLOYEE_COLUMNS = ["emp_id", "name", "email", "mobile", "city", "salary", "age", "dept_id", "manager_id",
                    "hire_date", "skills"]


def employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "employees")


def departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "departments")


def unique_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ``emp_id`` (repeated extract rows are identical copies)."""
    return employees(spark, tables_dir).dropDuplicates(["emp_id"])


def hire_day(c="hire_date"):
    """Hire date text as a DATE: ``yyyy-MM-dd``, ``yyyy/MM/dd`` or ``M/d/yyyy``, as stored; else NULL."""
    return parse_date(c)


# ---------------------------------------------------------------------------------------------- filters


def senior_employees(spark: SparkSession, tables_dir: str, minimum: int = 60) -> DataFrame:
    """Rows with ``age >= minimum`` (inclusive), every row kept."""
    return employees(spark, tables_dir).filter(F.col("age") >= minimum)


def employees_without_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose ``manager_id`` is NULL (a dangling id is not NULL)."""
    return employees(spark, tables_dir).filter(F.col("manager_id").isNull())


def employees_with_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose ``manager_id`` is not NULL: the complement of :func:`employees_without_manager`."""
    return employees(spark, tables_dir).filter(F.col("manager_id").isNotNull())


# ---------------------------------------------------------------------------------------------- joins


def employee_department_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employee row with its department name (NULL for a NULL or unknown ``dept_id``)."""
    names = departments(spark, tables_dir).select("dept_id", "dept_name")
    return employees(spark, tables_dir).select("emp_id", "name", "dept_id") \
        .join(names, "dept_id", "left").select("emp_id", "name", "dept_id", "dept_name")


def employee_department_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee rows of known departments, with the department name."""
    names = departments(spark, tables_dir).select("dept_id", "dept_name")
    return employees(spark, tables_dir).select("emp_id", "name", "dept_id") \
        .join(names, "dept_id", "inner").select("emp_id", "name", "dept_id", "dept_name")


def earning_more_than_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees paid strictly more than their direct manager (both salaries known)."""
    people = unique_employees(spark, tables_dir).select("emp_id", "name", "salary", "manager_id")
    return exceeds_parent(people, "emp_id", "manager_id", "salary", "manager_salary") \
        .select("emp_id", "name", "salary", "manager_id", "manager_salary")


def managers_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees who are some row's manager, once each."""
    people = unique_employees(spark, tables_dir).select("emp_id", "name", "manager_id")
    return referenced_parents(people, "emp_id", "manager_id").select("emp_id", "name")


def above_dept_average_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees paid strictly above their department's mean salary (NULL departments excluded)."""
    people = unique_employees(spark, tables_dir).select("emp_id", "name", "dept_id", "salary")
    return above_group_average(people, ["dept_id"], "salary", "dept_avg") \
        .select("emp_id", "name", "dept_id", "salary", "dept_avg")


def above_dept_average_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees older than their department's mean age (NULL departments excluded)."""
    people = unique_employees(spark, tables_dir).select("emp_id", "name", "dept_id", "age")
    return above_group_average(people, ["dept_id"], "age", "dept_avg") \
        .select("emp_id", "name", "dept_id", "age", "dept_avg")


def payroll_under_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For everyone with reports: how many people are below them, directly and at any depth, and their payroll."""
    people = unique_employees(spark, tables_dir).select("emp_id", "manager_id", "salary")
    direct = people.filter("manager_id != emp_id").groupBy(F.col("manager_id").alias("emp_id")) \
        .agg(F.count(F.lit(1)).alias("direct_reports"))
    below = descendant_totals(people, "emp_id", "manager_id", "salary").filter("descendants > 0")
    return below.join(direct, "emp_id").select("emp_id", "direct_reports", F.col("descendants").alias("all_reports"),
                                               F.col("total").alias("payroll"))


def management_chain_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manager steps from each employee to the top of their chain, and the top's id (NULL on cycles)."""
    people = unique_employees(spark, tables_dir).select("emp_id", "manager_id")
    return chain_depth(people, "emp_id", "manager_id", "depth", "top_id")


def stack_ragged_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``employees`` then ``shoppers``, aligned by column name; missing columns are NULL."""
    return stack_by_name([employees(spark, tables_dir), read_table(spark, tables_dir, "shoppers")])


# ---------------------------------------------------------------------------------------------- aggregates


def distinct_manager_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ``manager_id`` values, with and without NULL as a value."""
    return count_distinct_both(employees(spark, tables_dir), "manager_id")


def duplicate_emails(spark: SparkSession, tables_dir: str, min_count: int = 2) -> DataFrame:
    """E-mail values (exactly as stored; NULL is one value) shared by at least ``min_count`` employees."""
    people = unique_employees(spark, tables_dir).select("email")
    return duplicate_keys(people, ["email"], min_count, "employees")


def shared_manager_counts(spark: SparkSession, tables_dir: str, min_count: int = 2) -> DataFrame:
    """Managers (NULL included) with at least ``min_count`` direct reports."""
    people = unique_employees(spark, tables_dir).select("manager_id")
    return duplicate_keys(people, ["manager_id"], min_count, "reports")


def departments_over_payroll(spark: SparkSession, tables_dir: str, threshold: int = 200_000) -> DataFrame:
    """Departments (NULL and unknown ids are groups too) whose salary total is above ``threshold``."""
    people = unique_employees(spark, tables_dir).select("dept_id", "salary")
    return people.groupBy("dept_id").agg(F.sum("salary").alias("total_salary")) \
        .filter(F.col("total_salary") > threshold)


def average_salary_by_dept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean non-NULL salary per ``dept_id`` (NULL is a group)."""
    people = unique_employees(spark, tables_dir).select("dept_id", "salary")
    return people.groupBy("dept_id").agg(F.avg("salary").alias("avg_salary"))


def max_salary_by_dept_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest salary per department name; departments sharing a name form one group.

    Salaries are reduced to one maximum per ``dept_id`` before the join, so the join sees one row per
    department instead of one per employee.
    """
    per_dept = employees(spark, tables_dir).filter(F.col("dept_id").isNotNull()) \
        .groupBy("dept_id").agg(F.max("salary").alias("max_salary"))
    named = per_dept.join(departments(spark, tables_dir).select("dept_id", "dept_name"), "dept_id")
    return named.groupBy("dept_name").agg(F.max("max_salary").alias("max_salary"))


def department_pay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ``dept_id`` (NULL a group): name, headcount, mean, highest and second-highest salary.

    The second-highest salary is found among the distinct (department, salary) pairs -- a table bounded by
    the salary scale, not the head count.
    """
    people = unique_employees(spark, tables_dir).select("dept_id", "salary")
    summary = people.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.avg("salary").alias("avg_salary"),
        F.max("salary").alias("max_salary"),
    )
    pairs = people.filter(F.col("salary").isNotNull()).select("dept_id", "salary").distinct()
    below = join_back(pairs, summary.select("dept_id", "max_salary"), ["dept_id"]) \
        .filter(F.col("salary") < F.col("max_salary")) \
        .groupBy("dept_id").agg(F.max("salary").alias("second_salary"))
    full = join_back(summary, below, ["dept_id"], "left")
    names = departments(spark, tables_dir).select("dept_id", "dept_name")
    return full.join(names, "dept_id", "left").select(
        "dept_id", "dept_name", "headcount", "avg_salary", "max_salary", "second_salary")


def approx_salary_quantiles_by_dept(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of salary per department (NULL a group), each an actual
    salary within ``1 / accuracy`` of the exact rank; fixed-size sketches merge map-side."""
    people = unique_employees(spark, tables_dir).filter(F.col("salary").isNotNull())
    return people.groupBy("dept_id").agg(
        F.percentile_approx("salary", 0.5, accuracy).cast("long").alias("p50"),
        F.percentile_approx("salary", 0.9, accuracy).cast("long").alias("p90"),
    )


def shared_hire_months(spark: SparkSession, tables_dir: str, min_count: int = 2) -> DataFrame:
    """Hire months (unreadable dates form one NULL month) with at least ``min_count`` hires."""
    people = unique_employees(spark, tables_dir).select("hire_date")
    out = count_by_month(people, hire_day(), min_count, ("hire_year", "hire_month", "hires"))
    return out.select(F.col("hire_year").cast("int"), F.col("hire_month").cast("int"), "hires")


def employees_sharing_hire_month(spark: SparkSession, tables_dir: str, min_count: int = 2) -> DataFrame:
    """Every employee whose hire month holds at least ``min_count`` employees, with the group size."""
    people = unique_employees(spark, tables_dir).select(
        "emp_id", F.year(hire_day()).cast("int").alias("hire_year"),
        F.month(hire_day()).cast("int").alias("hire_month"))
    return with_group_count(people, ["hire_year", "hire_month"], "group_size") \
        .filter(F.col("group_size") >= min_count)


# ---------------------------------------------------------------------------------------------- ranking


def _valued(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_employees(spark, tables_dir).filter(F.col("salary").isNotNull())


def salary_dense_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank by salary, highest first (employees without a salary left out).

    The distinct salaries are numbered in order (exact positions without a single-partition window) and
    the rank is joined back by salary.
    """
    people = _valued(spark, tables_dir).select("emp_id", "salary")
    return dense_ranked(people, "salary", name="salary_rank").select("emp_id", "salary", "salary_rank")


def nth_highest_salary_rows(spark: SparkSession, tables_dir: str, n: int = 2, by_dept: bool = False) -> DataFrame:
    """Employees paid the n-th highest distinct salary (per department when ``by_dept``, NULL a group);
    none where a group has fewer than ``n`` distinct salaries."""
    people = _valued(spark, tables_dir).select("emp_id", "name", "salary", "dept_id")
    return nth_highest(people, "salary", n, ["dept_id"] if by_dept else []).select("emp_id", "name", "salary")


def nth_largest_salary_value(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """The smallest of the ``n`` highest distinct salaries (the minimum when there are fewer); one row,
    NULL with no salaries.  A top-``n`` that keeps ``n`` values per partition, not a full sort."""
    return nth_largest_value(employees(spark, tables_dir), "salary", n)


def nth_row_by_salary(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """The employee at position ``n`` by salary (highest first, NULLs last), ties broken by ``emp_id``."""
    people = unique_employees(spark, tables_dir).select("emp_id", "salary")
    return nth_row(people, [F.col("salary").desc_nulls_last(), F.col("emp_id")], n)


def second_highest_salary_scalar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the largest salary strictly below the maximum; NULL when there is none."""
    return second_highest_value(employees(spark, tables_dir), "salary", "second_highest_salary")


def top_salary_per_dept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In each department (NULL excluded), everyone tied for its highest salary, with the name."""
    return top_salaries_per_dept(spark, tables_dir, 1)


def top_salaries_per_dept(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """In each department (NULL excluded), everyone earning one of its ``n`` highest distinct salaries.

    The cut-off of each department is its maximum for ``n = 1``, otherwise its n-th distinct salary found
    by numbering the distinct (department, salary) pairs -- exact positions that stay balanced however
    many salaries one department has.  Rows meet the cut-off through a join on one row per department.
    """
    people = _valued(spark, tables_dir).filter(F.col("dept_id").isNotNull()) \
        .select("dept_id", "emp_id", "name", "salary")
    chosen = top_per_group(people, ["dept_id"], "salary", n)
    names = departments(spark, tables_dir).select("dept_id", "dept_name")
    return chosen.join(names, "dept_id", "left").select("dept_id", "dept_name", "emp_id", "name", "salary")


def top3_salaries_per_dept(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return top_salaries_per_dept(spark, tables_dir, n)


def median_salary_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The middle row (odd count) or middle two (even count) of each department by salary, then emp_id."""
    people = _valued(spark, tables_dir).select("dept_id", "emp_id", "salary")
    return median_rows(people, ["dept_id"], "salary", "emp_id").select("dept_id", "emp_id", "salary")


def longest_tenure_employee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employee with the earliest readable hire date (unreadable dates last), ties to the smallest id."""
    people = employees(spark, tables_dir).select("emp_id", "name", "hire_date")
    return people.orderBy(hire_day().asc_nulls_last(), F.col("emp_id")).limit(1)


def longest_tenure_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everyone who shares the earliest readable hire date, each employee once."""
    people = unique_employees(spark, tables_dir).select("emp_id", "name", "hire_date")
    first = people.agg(F.min(hire_day()).alias("first_day"))  # one row
    return people.join(F.broadcast(first), hire_day() == F.col("first_day")).select("emp_id", "name", "hire_date")


def department_salary_bands(spark: SparkSession, tables_dir: str, width: int = 10_000) -> DataFrame:
    """Employees per department and salary band; a band starts at a multiple of ``width``."""
    band = (F.floor(F.col("salary") / width) * width).cast("bigint")
    return unique_employees(spark, tables_dir).groupBy("dept_id", band.alias("band_start")) \
        .agg(F.count(F.lit(1)).alias("employees"))


def salary_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All employees in one total order (salary descending, NULLs last, then ``emp_id``) with their
    1-based position."""
    people = unique_employees(spark, tables_dir).select("emp_id", "name", "salary")
    return with_positions(people, [F.col("salary").desc_nulls_last(), F.col("emp_id")], "position") \
        .select("position", "emp_id", "name", "salary")


def salary_sorted_export(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write :func:`salary_order` to ``path`` (default: a new folder under the shared folder) so that
    reading the files in name order, rows in file order, gives position order; returns the export."""
    path = path or run_dir(spark, "salary-export")
    write_ordered(salary_order(spark, tables_dir), path, "position")
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------------------------- dedup


def dedup_emails_keep_lowest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole row per e-mail value (as stored; NULL one group): the one with the lowest ``emp_id``."""
    return keep_first(employees(spark, tables_dir), ["email"], F.col("emp_id"))


def surplus_duplicate_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows :func:`dedup_emails_keep_lowest` removes: the input minus one copy of each kept row."""
    return surplus_rows(employees(spark, tables_dir), ["email"], F.col("emp_id"), ["emp_id"]) \
        .select(*EMPLOYEE_COLUMNS)


# ---------------------------------------------------------------------------------------------- cleaning


def collapse_name_spaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names with each ASCII whitespace run collapsed to one space (ends not trimmed)."""
    return employees(spark, tables_dir).select("emp_id", collapse_whitespace("name").alias("name"))


def parse_hire_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hire dates parsed to DATE (first of three formats, as stored; else NULL), one row per employee."""
    return unique_employees(spark, tables_dir).select("emp_id", "hire_date", hire_day().alias("hire_day"))


def with_issues(df: DataFrame) -> DataFrame:
    """Employees with tidy text, ``hire_day`` instead of the text date, and the sorted names of the columns whose
    values need repair in ``issues``: a negative age, an e-mail that isn't text, one ``@`` and text, an unreadable
    hire date.  NULL is no issue."""
    tidy = df.withColumns({c: tidy_text(c) for c in ("name", "email", "mobile", "city")}).withColumn("hire_day", hire_day())
    checks = {"age": F.col("age") < 0, "email": ~F.col("email").rlike(r"\A[^@]+@[^@]+\z"),
              "hire_date": F.col("hire_date").isNotNull() & F.col("hire_day").isNull()}
    issues = F.array_compact(F.array(*[F.when(failed, F.lit(column)) for column, failed in checks.items()]))
    return tidy.withColumn("issues", issues)


def clean_employee_extract(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish the employees in two tables under ``target``, written in one pass: ``table=clean`` has those without
    issues, ``table=quarantine`` the others.  Returns the rows of both."""
    target = target or run_dir(spark, "clean-employees")
    columns = ["emp_id", "name", "email", "mobile", "city", "salary", "age", "dept_id", "manager_id", "hire_day", "skills", "issues"]
    checked = with_issues(unique_employees(spark, tables_dir)).select(
        *columns, F.when(F.size("issues") == 0, "clean").otherwise("quarantine").alias("table"))
    checked.write.mode("overwrite").partitionBy("table").parquet(target)
    return spark.read.schema(checked.schema).parquet(target).select(columns)


# ---------------------------------------------------------------------------------------------- masking


def mask_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail addresses masked, one row per employee row."""
    return employees(spark, tables_dir).select("emp_id", "email", mask_email_expr("email").alias("masked_email"))


def mask_phone_keep2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mobiles trimmed, two characters kept at each end, the rest starred."""
    return employees(spark, tables_dir).select(
        "emp_id", "mobile", mask_middle("mobile", keep=2, strip=True).alias("masked_mobile"))


def mask_phone_keep1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mobiles untrimmed, one character kept at each end, the rest starred."""
    return employees(spark, tables_dir).select(
        "emp_id", "mobile", mask_middle("mobile", keep=1, strip=False).alias("masked_mobile"))


def masked_employees(df: DataFrame) -> DataFrame:
    """The extract with ``email`` and ``mobile`` masked in place, every other column untouched."""
    return df.withColumns({"email": mask_email_expr("email"), "mobile": mask_middle("mobile", 2, True)})


def mask_contacts_side_by_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract with masked contacts beside the originals (``newemail``, ``newmobile``), for checking the
    masks before publishing."""
    return employees(spark, tables_dir).withColumns(
        {"newemail": mask_email_expr("email"), "newmobile": mask_middle("mobile", 2, True)})


def mask_employee_contacts(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish the extract with contacts masked to ``target`` (replacing it; default: a new folder under
    the shared folder) and return the published table.  Only masked values are written."""
    masked = masked_employees(employees(spark, tables_dir))
    target = target or run_dir(spark, "masked-employees")
    write_table(masked, target, "overwrite")
    return spark.read.parquet(target)


def dedup_and_mask_contacts(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """One contact per e-mail value (lowest ``emp_id``) with address and mobile masked, published to
    ``target`` (replacing the earlier table; default: a new folder under the shared folder)."""
    kept = keep_first(employees(spark, tables_dir).select("emp_id", "name", "email", "mobile"),
                      ["email"], F.col("emp_id"))
    published = kept.select("emp_id", "name", mask_email_expr("email").alias("masked_email"),
                            mask_middle("mobile", 2, True).alias("masked_mobile"))
    target = target or run_dir(spark, "published-contacts")
    write_table(published, target, "overwrite")
    return spark.read.parquet(target)


# ---------------------------------------------------------------------------------------------- quality


def count_nulls(spark: SparkSession, tables_dir: str, column: str = "salary") -> DataFrame:
    """One row: SQL NULLs in ``column`` of the extract, every row counted."""
    return count_nulls_op(employees(spark, tables_dir), column)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and NULL count of every column of the extract, from one scan."""
    return null_profile_op(employees(spark, tables_dir))


def validate_table(spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = tuple(EMPLOYEE_COLUMNS),
                   rows: int | None = None, nulls: Mapping[str, int] | None = None,
                   enforce: bool = True) -> DataFrame:
    """Checks of the extract against expectations, one row per check (see ``check_table``).  By default:
    the expected column set and the promised non-NULL columns.  With ``enforce`` every check is reported
    and the job then fails if any did not pass."""
    expected_nulls = {"emp_id": 0, "age": 0} if nulls is None else nulls
    results = check_table(employees(spark, tables_dir), list(columns) if columns is not None else None, rows,
                          expected_nulls)
    return enforce_checks(results) if enforce else results


# ---------------------------------------------------------------------------------------------- oracle SQL
# DuckDB statements over the same tables (registered as views under their names) stating what each job
# returns; the test suite compares the jobs with them.

_UNIQUE = "WITH e AS (SELECT DISTINCT * FROM employees)"
_HIRE_DAY = ("COALESCE(CAST(try_strptime(hire_date, '%Y-%m-%d') AS DATE), "
             "CAST(try_strptime(hire_date, '%Y/%m/%d') AS DATE), CAST(try_strptime(hire_date, '%m/%d/%Y') AS DATE))")

SENIOR_EMPLOYEES_SQL = "SELECT * FROM employees WHERE age >= 60"
EMPLOYEES_WITHOUT_MANAGER_SQL = "SELECT * FROM employees WHERE manager_id IS NULL"
EMPLOYEES_WITH_MANAGER_SQL = "SELECT * FROM employees WHERE manager_id IS NOT NULL"
EMPLOYEE_DEPARTMENT_LEFT_SQL = """
SELECT e.emp_id, e.name, e.dept_id, d.dept_name FROM employees e LEFT JOIN departments d ON e.dept_id = d.dept_id"""
EMPLOYEE_DEPARTMENT_INNER_SQL = """
SELECT e.emp_id, e.name, e.dept_id, d.dept_name FROM employees e JOIN departments d ON e.dept_id = d.dept_id"""
EARNING_MORE_THAN_MANAGER_SQL = _UNIQUE + """
SELECT a.emp_id, a.name, a.salary, a.manager_id, b.salary AS manager_salary
FROM e a JOIN e b ON a.manager_id = b.emp_id WHERE a.salary > b.salary"""
MANAGERS_LIST_SQL = _UNIQUE + """
SELECT emp_id, name FROM e WHERE emp_id IN (SELECT manager_id FROM employees WHERE manager_id IS NOT NULL)"""
ABOVE_DEPT_AVERAGE_SALARY_SQL = _UNIQUE + """
, g AS (SELECT dept_id, avg(salary) AS dept_avg FROM e WHERE dept_id IS NOT NULL GROUP BY dept_id)
SELECT e.emp_id, e.name, e.dept_id, e.salary, g.dept_avg FROM e JOIN g ON e.dept_id = g.dept_id
WHERE e.salary > g.dept_avg"""
ABOVE_DEPT_AVERAGE_AGE_SQL = _UNIQUE + """
, g AS (SELECT dept_id, avg(age) AS dept_avg FROM e WHERE dept_id IS NOT NULL GROUP BY dept_id)
SELECT e.emp_id, e.name, e.dept_id, e.age, g.dept_avg FROM e JOIN g ON e.dept_id = g.dept_id
WHERE e.age > g.dept_avg"""
MANAGEMENT_CHAIN_DEPTH_SQL = _UNIQUE.replace("WITH", "WITH RECURSIVE") + """
, n AS (SELECT e.emp_id, CASE WHEN m.emp_id IS NOT NULL THEN e.manager_id END AS parent
        FROM e LEFT JOIN (SELECT emp_id FROM e) m ON e.manager_id = m.emp_id),
walk AS (
  SELECT emp_id, parent AS cur, 0 AS depth, emp_id AS node FROM n
  UNION ALL
  SELECT w.emp_id, n.parent, w.depth + 1, n.emp_id FROM walk w JOIN n ON w.cur = n.emp_id
  WHERE w.cur IS NOT NULL AND w.depth <= (SELECT count(*) FROM n)
)
SELECT n.emp_id, CAST(t.depth AS INTEGER) AS depth, t.node AS top_id
FROM n LEFT JOIN (SELECT emp_id, depth, node FROM walk WHERE cur IS NULL) t ON n.emp_id = t.emp_id"""
STACK_RAGGED_TABLES_SQL = """
SELECT emp_id, name, email, mobile, city, salary, age, dept_id, manager_id, hire_date, skills,
       NULL::BIGINT AS customer_id, NULL::VARCHAR AS segment FROM employees
UNION ALL
SELECT NULL, name, NULL, NULL, city, NULL, NULL, NULL, NULL, NULL, NULL, customer_id, segment FROM shoppers"""
DISTINCT_MANAGER_COUNT_SQL = """
SELECT CAST(count(DISTINCT manager_id) + max(CASE WHEN manager_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS with_null,
       CAST(count(DISTINCT manager_id) AS BIGINT) AS without_null FROM employees"""
DUPLICATE_EMAILS_SQL = _UNIQUE + """
SELECT email, count(*) AS employees FROM e GROUP BY email HAVING count(*) >= 2"""
SHARED_MANAGER_COUNTS_SQL = _UNIQUE + """
SELECT manager_id, count(*) AS reports FROM e GROUP BY manager_id HAVING count(*) >= 2"""
DEPARTMENTS_OVER_PAYROLL_SQL = _UNIQUE + """
SELECT dept_id, CAST(sum(salary) AS BIGINT) AS total_salary FROM e GROUP BY dept_id HAVING sum(salary) > 200000"""
AVERAGE_SALARY_BY_DEPT_SQL = _UNIQUE + """
SELECT dept_id, avg(salary) AS avg_salary FROM e GROUP BY dept_id"""
MAX_SALARY_BY_DEPT_NAME_SQL = """
SELECT d.dept_name, max(e.salary) AS max_salary FROM employees e JOIN departments d ON e.dept_id = d.dept_id
GROUP BY d.dept_name"""
DEPARTMENT_PAY_SUMMARY_SQL = _UNIQUE + """
, s AS (SELECT dept_id, count(*) AS headcount, avg(salary) AS avg_salary, max(salary) AS max_salary
        FROM e GROUP BY dept_id),
  b AS (SELECT e.dept_id, max(e.salary) AS second_salary FROM e JOIN s ON e.dept_id IS NOT DISTINCT FROM s.dept_id
        WHERE e.salary < s.max_salary GROUP BY e.dept_id)
SELECT s.dept_id, d.dept_name, s.headcount, s.avg_salary, s.max_salary, b.second_salary
FROM s LEFT JOIN b ON s.dept_id IS NOT DISTINCT FROM b.dept_id LEFT JOIN departments d ON s.dept_id = d.dept_id"""
SHARED_HIRE_MONTHS_SQL = _UNIQUE + f"""
SELECT CAST(year({_HIRE_DAY}) AS INTEGER) AS hire_year, CAST(month({_HIRE_DAY}) AS INTEGER) AS hire_month,
       count(*) AS hires FROM e GROUP BY 1, 2 HAVING count(*) >= 2"""
EMPLOYEES_SHARING_HIRE_MONTH_SQL = _UNIQUE + f"""
, m AS (SELECT emp_id, CAST(year({_HIRE_DAY}) AS INTEGER) AS hire_year,
               CAST(month({_HIRE_DAY}) AS INTEGER) AS hire_month FROM e)
SELECT emp_id, hire_year, hire_month, count(*) OVER (PARTITION BY hire_year, hire_month) AS group_size
FROM m QUALIFY group_size >= 2"""
SALARY_DENSE_RANK_SQL = _UNIQUE + """
SELECT emp_id, salary, dense_rank() OVER (ORDER BY salary DESC) AS salary_rank FROM e WHERE salary IS NOT NULL"""
NTH_HIGHEST_SALARY_ROWS_SQL = _UNIQUE + """
SELECT emp_id, name, salary FROM e WHERE salary = (
  SELECT salary FROM (SELECT DISTINCT salary FROM e WHERE salary IS NOT NULL) ORDER BY salary DESC LIMIT 1 OFFSET 1)"""
NTH_LARGEST_SALARY_VALUE_SQL = """
SELECT min(salary) AS salary FROM (
  SELECT DISTINCT salary FROM employees WHERE salary IS NOT NULL ORDER BY salary DESC LIMIT 2)"""
NTH_ROW_BY_SALARY_SQL = _UNIQUE + """
SELECT emp_id, salary FROM e ORDER BY salary DESC NULLS LAST, emp_id LIMIT 1 OFFSET 1"""
SECOND_HIGHEST_SALARY_SCALAR_SQL = """
SELECT max(salary) AS second_highest_salary FROM employees WHERE salary < (SELECT max(salary) FROM employees)"""
TOP_SALARY_PER_DEPT_SQL = _UNIQUE + """
SELECT e.dept_id, d.dept_name, e.emp_id, e.name, e.salary FROM e LEFT JOIN departments d ON e.dept_id = d.dept_id
WHERE e.dept_id IS NOT NULL AND e.salary = (SELECT max(salary) FROM e x WHERE x.dept_id = e.dept_id)"""
TOP3_SALARIES_PER_DEPT_SQL = _UNIQUE + """
, r AS (SELECT dept_id, salary, dense_rank() OVER (PARTITION BY dept_id ORDER BY salary DESC) AS rk
        FROM (SELECT DISTINCT dept_id, salary FROM e WHERE salary IS NOT NULL AND dept_id IS NOT NULL))
SELECT e.dept_id, d.dept_name, e.emp_id, e.name, e.salary
FROM e JOIN r ON e.dept_id = r.dept_id AND e.salary = r.salary AND r.rk <= 3
LEFT JOIN departments d ON e.dept_id = d.dept_id"""
MEDIAN_SALARY_ROWS_SQL = _UNIQUE + """
, p AS (SELECT dept_id, emp_id, salary,
               row_number() OVER (PARTITION BY dept_id ORDER BY salary, emp_id) AS pos,
               count(*) OVER (PARTITION BY dept_id) AS n
        FROM e WHERE salary IS NOT NULL)
SELECT dept_id, emp_id, salary FROM p WHERE pos * 2 >= n AND pos * 2 <= n + 2"""
LONGEST_TENURE_EMPLOYEE_SQL = f"""
SELECT emp_id, name, hire_date FROM employees ORDER BY {_HIRE_DAY} NULLS LAST, emp_id LIMIT 1"""
LONGEST_TENURE_WITH_TIES_SQL = _UNIQUE + f"""
SELECT emp_id, name, hire_date FROM e WHERE {_HIRE_DAY} = (SELECT min({_HIRE_DAY}) FROM e)"""
DEPARTMENT_SALARY_BANDS_SQL = _UNIQUE + """
SELECT dept_id, salary - ((salary % 10000) + 10000) % 10000 AS band_start, count(*) AS employees FROM e GROUP BY 1, 2"""
SALARY_SORTED_EXPORT_SQL = _UNIQUE + """
SELECT row_number() OVER (ORDER BY salary DESC NULLS LAST, emp_id) AS position, emp_id, name, salary FROM e"""
DEDUP_EMAILS_KEEP_LOWEST_SQL = _UNIQUE + """
SELECT * FROM e WHERE emp_id IN (SELECT min(emp_id) FROM e GROUP BY email)"""
SURPLUS_DUPLICATE_EMAILS_SQL = """
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY emp_id) AS copy FROM employees),
kept AS (SELECT min(emp_id) AS emp_id FROM employees GROUP BY email)
SELECT emp_id, name, email, mobile, city, salary, age, dept_id, manager_id, hire_date, skills FROM numbered
WHERE NOT (emp_id IN (SELECT emp_id FROM kept) AND copy = 1)"""
COLLAPSE_NAME_SPACES_SQL = r"""
SELECT emp_id, regexp_replace(name, '[ \t\n\r\f\v]+', ' ', 'g') AS name FROM employees"""
PARSE_HIRE_DATES_SQL = _UNIQUE + f"""
SELECT emp_id, hire_date, {_HIRE_DAY} AS hire_day FROM e"""
MASK_EMAIL_SQL = """
SELECT emp_id, email, CASE WHEN strpos(email, '@') > 0 THEN
  substr(email, 1, 1) || repeat('*', greatest(strpos(email, '@') - 3, 0))
  || CASE WHEN strpos(email, '@') = 1 THEN right(email, 1) ELSE substr(email, strpos(email, '@') - 1, 1) END
  || substr(email, strpos(email, '@')) ELSE email END AS masked_email FROM employees"""
_TRIMMED = r"regexp_replace(mobile, '^\s+|\s+$', '', 'g')"
MASK_PHONE_KEEP2_SQL = f"""
SELECT emp_id, mobile, left({_TRIMMED}, 2) || repeat('*', greatest(length({_TRIMMED}) - 4, 0))
  || right({_TRIMMED}, 2) AS masked_mobile FROM employees"""
MASK_PHONE_KEEP1_SQL = """
SELECT emp_id, mobile, left(mobile, 1) || repeat('*', greatest(length(mobile) - 2, 0)) || right(mobile, 1)
  AS masked_mobile FROM employees"""
COUNT_NULLS_SQL = "SELECT count(*) FILTER (WHERE salary IS NULL) AS null_count FROM employees"
NULL_PROFILE_SQL = """
SELECT column_name, total_rows, null_count FROM (
  SELECT count(*) AS total_rows, count(*) - count(emp_id) AS emp_id, count(*) - count(name) AS name,
         count(*) - count(email) AS email, count(*) - count(mobile) AS mobile, count(*) - count(city) AS city,
         count(*) - count(salary) AS salary, count(*) - count(age) AS age, count(*) - count(dept_id) AS dept_id,
         count(*) - count(manager_id) AS manager_id, count(*) - count(hire_date) AS hire_date,
         count(*) - count(skills) AS skills FROM employees)
UNPIVOT (null_count FOR column_name IN (emp_id, name, email, mobile, city, salary, age, dept_id, manager_id,
                                        hire_date, skills))"""
_MASKED_EMAIL = MASK_EMAIL_SQL.split("SELECT emp_id, email, ", 1)[1].split(" AS masked_email FROM employees")[0]
_MASKED_MOBILE = MASK_PHONE_KEEP2_SQL.split("SELECT emp_id, mobile, ", 1)[1].split(" AS masked_mobile FROM employees")[0]
MASK_EMPLOYEE_CONTACTS_SQL = f"""
SELECT emp_id, name, {_MASKED_EMAIL} AS email, {_MASKED_MOBILE} AS mobile, city, salary, age, dept_id, manager_id,
       hire_date, skills FROM employees"""
MASK_CONTACTS_SIDE_BY_SIDE_SQL = f"""
SELECT emp_id, name, email, mobile, city, salary, age, dept_id, manager_id, hire_date, skills,
       {_MASKED_EMAIL} AS newemail, {_MASKED_MOBILE} AS newmobile FROM employees"""
DEDUP_AND_MASK_CONTACTS_SQL = _UNIQUE + f"""
SELECT emp_id, name, {_MASKED_EMAIL} AS masked_email, {_MASKED_MOBILE} AS masked_mobile
FROM e WHERE emp_id IN (SELECT min(emp_id) FROM e GROUP BY email)"""
VALIDATE_TABLE_SQL = f"""
SELECT "check", expected, actual, coalesce(expected = actual, false) AS passed FROM (
  SELECT 'columns' AS "check", '{",".join(sorted(EMPLOYEE_COLUMNS))}' AS expected,
         (SELECT string_agg(column_name, ',' ORDER BY column_name) FROM (DESCRIBE employees)) AS actual
  UNION ALL
  SELECT 'nulls:emp_id', '0', CAST(count(*) - count(emp_id) AS VARCHAR) FROM employees
  UNION ALL
  SELECT 'nulls:age', '0', CAST(count(*) - count(age) AS VARCHAR) FROM employees)"""

PAYROLL_UNDER_MANAGER_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT emp_id, manager_id, salary FROM employees),
below(emp_id, report) AS (
  SELECT m.emp_id, e.emp_id FROM e JOIN e m ON e.manager_id = m.emp_id
  UNION SELECT b.emp_id, e.emp_id FROM below b JOIN e ON e.manager_id = b.report)
SELECT b.emp_id, count(*) FILTER (WHERE e.manager_id = b.emp_id) AS direct_reports, count(*) AS all_reports,
       CAST(sum(e.salary) AS BIGINT) AS payroll
FROM below b JOIN e ON e.emp_id = b.report WHERE b.report <> b.emp_id GROUP BY b.emp_id"""
_DUCK_SPACE = "[\\s\\x{000B}\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
CLEAN_EMPLOYEE_EXTRACT_SQL = """
WITH d AS (SELECT DISTINCT ON (emp_id) * FROM employees),
t AS (SELECT emp_id, salary, age, dept_id, manager_id, skills, hire_date, """ + ", ".join(
    f"nullif(trim(regexp_replace({c}, '{_DUCK_SPACE}+', ' ', 'g')), '') AS {c}" for c in ("name", "email", "mobile", "city")) + """,
      """ + _HIRE_DAY + """ AS hire_day FROM d)
SELECT emp_id, name, email, mobile, city, salary, age, dept_id, manager_id, hire_day, skills,
       list_filter([CASE WHEN age < 0 THEN 'age' END,
                    CASE WHEN NOT regexp_full_match(email, '[^@]+@[^@]+') THEN 'email' END,
                    CASE WHEN hire_date IS NOT NULL AND hire_day IS NULL THEN 'hire_date' END], lambda x: x IS NOT NULL) AS issues
FROM t"""
