"""External users and their access.

``external_users`` turns a legacy user master into target user rows: names
split into first, middle and last, the e-mail address as login, the lock
flag and active state as 0/1, mode 'e'.  Rows that the target would refuse
(no id, no or malformed e-mail, a login already taken by a lower id) go to
rejects with every failed rule named, and the rest carry on.

``grant_access`` gives every external user role 5, maps users to their
operating company, and opens menu 142 on each PSC block a user works on;
``revoke_menus`` removes menus from a role.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formshift.functions import clean
from formshift.operators.reshape import union_all
from formshift.operators.select import Result, delete_where, map_columns, split_rejects
from formshift.sources.tables import load, load_many, small_extract

EXTERNAL_APP = 301
EXTERNAL_ROLE = 5
BLOCK_MENU = 142
PSC_BLOCK_TYPE = 1
# Menus taken away from role 11.
REVOKED_ROLE = 11
REVOKED_MENUS = (140, 143, 144, 147, 190, 191, 192, 184)

USER_COLUMNS = ["migrated_user_id", "first_name", "middle_name", "last_name", "full_name", "user_name", "mobile_no",
                "email_id", "department_name", "designation", "user_mode", "is_account_locked", "is_active",
                "is_migrated", "is_password_changed"]
EMAIL = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"


def external_users(master: DataFrame, app_id: int = EXTERNAL_APP) -> Result:
    """Target user rows for one application's external users, and the rejects.

    ``master``: (userid, name, email, phone, role, designation, is_locked, user_status, appid).
    """
    rows = master.filter(F.col("appid") == F.lit(app_id))
    login = F.lower(F.trim("email"))
    rules = {
        "missing_user_id": F.col("userid").isNull() | (F.trim("userid") == F.lit("")),
        "missing_email": F.col("email").isNull() | (F.trim("email") == F.lit("")),
        "malformed_email": F.col("email").isNotNull() & (F.trim("email") != F.lit("")) & ~F.trim("email").rlike(EMAIL),
    }
    valid = ~F.greatest(*[F.coalesce(rule, F.lit(False)) for rule in rules.values()])
    # Only valid rows claim a login; the others are spread over many groups of their own.
    claimed = F.when(valid, login).otherwise(F.concat(F.lit("\n"), F.xxhash64(*rows.columns).cast("string")))
    first_claim = Window.partitionBy(claimed).orderBy(F.col("userid").asc_nulls_last())
    rows = rows.withColumn("__claim", F.when(valid, F.row_number().over(first_claim)))
    checked = split_rejects(rows, {**rules, "duplicate_login": F.coalesce(F.col("__claim") > 1, F.lit(False))}, ["userid"])
    first, middle, last = clean.split_names("name")
    out = map_columns(checked.output, {
        "migrated_user_id": "userid", "first_name": first, "middle_name": middle, "last_name": last,
        "full_name": "name", "user_name": F.trim("email"), "mobile_no": "phone", "email_id": F.trim("email"),
        "department_name": "role", "designation": "designation", "user_mode": F.lit("e"),
        "is_account_locked": clean.to_flag(F.col("is_locked").cast("string"), "1", whitespace=True),
        "is_active": clean.to_flag("user_status", "ACTIVE", whitespace=True),
    }, {"is_migrated": (1, "int"), "is_password_changed": (0, "int")}, USER_COLUMNS)
    return Result(out, checked.rejects)


def migrate_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target rows of the external users of one application; repeated source rows are one user."""
    return external_users(load(spark, source_dir, "ext_users").drop("blocks").dropDuplicates()).output


ACCESS_COLUMNS = ["grant", "user_id", "role_id", "operator_id", "block_id", "menu_id", "granted_on"]


def grant_access(users: DataFrame, operators: DataFrame, user_blocks: DataFrame, block_map: DataFrame) -> DataFrame:
    """All grants as one table: role, operator and block-menu rows.

    ``users``: (user_id, migrated_user_id, user_mode); ``operators``: (legacy_user, operator_id);
    ``user_blocks``: (legacy_user, block_number, block_type, approved_on).  ``block_map`` is a
    fixed-size dimension and is broadcast.
    """
    external = users.filter(F.col("user_mode") == F.lit("e"))
    roles = external.select(F.lit("role").alias("grant"), "user_id", F.lit(EXTERNAL_ROLE).alias("role_id"),
                            F.lit(None).cast("bigint").alias("operator_id"), F.lit(None).cast("bigint").alias("block_id"),
                            F.lit(None).cast("int").alias("menu_id"), F.lit(None).cast("timestamp_ntz").alias("granted_on"))
    ops = (users.join(operators, F.col("migrated_user_id") == F.col("legacy_user"))
           .select(F.lit("operator").alias("grant"), "user_id", F.lit(None).cast("int").alias("role_id"),
                   F.col("operator_id").cast("bigint"), F.lit(None).cast("bigint").alias("block_id"),
                   F.lit(None).cast("int").alias("menu_id"), F.lit(None).cast("timestamp_ntz").alias("granted_on")))
    psc = block_map.filter(F.col("regime") == F.lit("PSC")).select(
        F.col("migrated_block_id").alias("__num"), F.col("block_id").alias("__block"))
    blocks = (user_blocks.filter(F.col("block_type") == PSC_BLOCK_TYPE)
              .join(F.broadcast(psc), F.col("block_number") == F.col("__num")))
    menus = (external.join(blocks, F.col("migrated_user_id") == F.col("legacy_user"))
             .groupBy("user_id", "__block").agg(F.min("approved_on").alias("granted_on"))
             .select(F.lit("block_menu").alias("grant"), "user_id", F.lit(EXTERNAL_ROLE).alias("role_id"),
                     F.lit(None).cast("bigint").alias("operator_id"), F.col("__block").alias("block_id"),
                     F.lit(BLOCK_MENU).alias("menu_id"), "granted_on"))
    return roles.unionByName(ops).unionByName(menus).select(*ACCESS_COLUMNS)


def change_access(grants: DataFrame, role_menus: DataFrame, role_id: int = REVOKED_ROLE,
                  menus: Sequence[int] = REVOKED_MENUS) -> DataFrame:
    """The grants, and one ``revoked_menu`` row for each menu that ``revoke_menus`` takes from the role."""
    kept = revoke_menus(role_menus, role_id, menus).select("role_id", "menu_id")
    gone = role_menus.select("role_id", "menu_id").distinct().join(kept, ["role_id", "menu_id"], "left_anti")
    return union_all(grants, gone.withColumn("grant", F.lit("revoked_menu"))).select(*ACCESS_COLUMNS)


def revoke_menus(role_menus: DataFrame, role_id: int = REVOKED_ROLE, menus: Sequence[int] = REVOKED_MENUS) -> DataFrame:
    """The role-menu table without ``menus`` for ``role_id``."""
    return delete_where(role_menus, (F.col("role_id") == role_id) & F.col("menu_id").isin(list(menus)))


def grant_user_access(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grants for the external users of one application, and the menus taken from a role."""
    t = load_many(spark, source_dir, ["ext_users", "user_map", "block_map", "small_extracts"])
    users = t["ext_users"].where(F.col("appid") == EXTERNAL_APP).withColumnRenamed("userid", "legacy_user")
    blocks = users.select("legacy_user", F.inline("blocks")).select(
        "legacy_user", F.col("field_id").alias("block_number"), "block_type", F.col("approved_time").alias("approved_on"))
    operators = users.where("operator_id IS NOT NULL").select("legacy_user", "operator_id").distinct()
    grants = grant_access(t["user_map"], operators, blocks, t["block_map"])
    return change_access(grants, small_extract(t["small_extracts"], "role_menu").select("role_id", "menu_id"))
