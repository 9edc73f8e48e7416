"""Id-to-name lookup tables shared by streaming jobs, rankings and dashboards.

None has a broadcast hint because they all grow with the platform. Spark broadcasts a lookup while
its measured size is below the threshold, and otherwise uses a shuffle join with skew handling.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.domain import LISTED_COURSE_FORMAT
from coursepulse.sources.database import Database
from coursepulse.sources.folders import create_scratch_folder
from coursepulse.sources.partitions import replace_table
from coursepulse.sources.tables import Tables


def filter_listed_courses(courses: DataFrame) -> DataFrame:
    return courses.where(F.col("format") == LISTED_COURSE_FORMAT)


def exclude_deleted_users(users: DataFrame) -> DataFrame:
    return users.where("deleted = 0")


def read_user_names(tables: Database) -> DataFrame:
    """Return `user_id` and `user_name` for all accounts; the name is null if either part is."""
    users = tables.read("platform_users")
    return users.selectExpr(
        "id as user_id", "concat(firstname, ' ', lastname) as user_name"
    )


def read_course_names(tables: Database) -> DataFrame:
    """Return `course_id` and `course_name` for listed courses."""
    return filter_listed_courses(tables.read("courses")).selectExpr(
        "id as course_id", "fullname as course_name"
    )


def read_discussion_titles(tables: Database) -> DataFrame:
    discussions = tables.read("forum_discussions")
    return discussions.selectExpr("id as discussion_id", "name as discussion_title")


def select_rankable_items(lookup: DataFrame) -> DataFrame:
    """Return `item_id` and `name` for lookup rows with a non-zero id and a non-empty name."""
    return lookup.toDF("item_id", "name").where("item_id != 0 and name != ''")


def read_item_courses(tables: Database) -> DataFrame:
    """Return `enrol_id` and `course_id` for purchasable items, with `course_name` if listed."""
    items = tables.read("enrol_methods").selectExpr(
        "id as enrol_id", "courseid as course_id"
    )
    return items.join(read_course_names(tables), "course_id", "left")


def get_valid_course_categories(courses: DataFrame, categories: DataFrame) -> DataFrame:
    """Return `course_id` and `category_id` for courses whose category exists."""
    # A semi join preserves the size estimate, so Spark can broadcast without shuffling the events.
    return courses.selectExpr("id as course_id", "category as category_id").join(
        categories.selectExpr("id as category_id"), "category_id", "semi"
    )


def read_all_names(tables: Database) -> DataFrame:
    """Union the four lookups into one table with columns `kind`, `id` and `name`."""
    lookups = {
        "user": read_user_names(tables),
        "course": read_course_names(tables),
        "discussion": read_discussion_titles(tables),
        "enrol": read_item_courses(tables).select("enrol_id", "course_name"),
    }
    tagged_lookups = [
        lookup.select(F.lit(kind), "*") for kind, lookup in lookups.items()
    ]
    return reduce(DataFrame.union, tagged_lookups).toDF("kind", "id", "name")


def publish_name_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the names of users, listed courses, discussions and paid items as one table."""
    return replace_table(
        read_all_names(Tables(spark, data_dir)), create_scratch_folder(spark, "names")
    )
