"""External users and access grants on small made-up rows, odd cases included."""

from __future__ import annotations

from formshift.plans import users as u

MASTER = "userid string, name string, email string, phone string, role string, designation string, " \
         "is_locked string, user_status string, appid int"


def test_external_users_split_names_and_reject_bad_rows(spark):
    # Made up for the test: people, addresses and states are invented.
    rows = [("U1", "Asha  Rani Devi", "asha@x.example", "1", "Operator", "Head", "0", " active ", 301),
            ("U2", "Bo", "BO@x.example ", None, "Operator", None, "1", "INACTIVE", 301),
            ("U3", "Cy Dee", "bo@x.example", None, None, None, None, None, 301),
            ("U4", None, None, None, None, None, None, None, 301),
            (None, "No Id", "noid@x.example", None, None, None, None, None, 301),
            ("U6", "Ed", "not-an-address", None, None, None, None, None, 301),
            ("U7", "Other App", "o@x.example", None, None, None, None, None, 302)]
    result = u.external_users(spark.createDataFrame(rows, MASTER))
    got = {r.migrated_user_id: r for r in result.output.collect()}
    assert set(got) == {"U1", "U2"}
    assert (got["U1"].first_name, got["U1"].middle_name, got["U1"].last_name) == ("Asha", "Rani", "Devi")
    assert (got["U2"].first_name, got["U2"].middle_name, got["U2"].last_name) == ("Bo", "", "")
    assert got["U1"].is_active == 1 and got["U2"].is_active == 0 and got["U2"].is_account_locked == 1
    assert got["U2"].user_name == "BO@x.example" and got["U1"].user_mode == "e"
    reasons = {r.userid: r.reasons for r in result.rejects.collect()}
    assert reasons == {"U3": "duplicate_login", "U4": "missing_email", None: "missing_user_id",
                       "U6": "malformed_email"}


def test_grants_and_revokes(spark):
    users = spark.createDataFrame([(1, "L1", "e"), (2, "L2", "i"), (3, "L3", "e")],
                                  "user_id bigint, migrated_user_id string, user_mode string")
    operators = spark.createDataFrame([("L1", 900)], "legacy_user string, operator_id long")
    blocks = spark.createDataFrame([("L1", 12, 1, None), ("L1", 13, 2, None), ("L3", 99, 1, None)],
                                   "legacy_user string, block_number int, block_type int, approved_on timestamp_ntz")
    block_map = spark.createDataFrame([(500, 12, "PSC", "B12"), (501, 12, "NELP", "B12N"), (502, 13, "PSC", "B13")],
                                      "block_id bigint, migrated_block_id int, regime string, block_name string")
    grants = {(r.grant, r.user_id, r.block_id) for r in u.grant_access(users, operators, blocks, block_map).collect()}
    assert grants == {("role", 1, None), ("role", 3, None), ("operator", 1, None), ("block_menu", 1, 500)}
    role_menus = spark.createDataFrame([(11, 140), (11, 141), (5, 140), (11, 184), (None, 140)],
                                       "role_id int, menu_id int")
    kept = sorted((r.role_id or 0, r.menu_id) for r in u.revoke_menus(role_menus).collect())
    assert kept == [(0, 140), (5, 140), (11, 141)]


def test_users_of_the_extracts(spark, sf_dir):
    users = u.migrate_users(spark, sf_dir)
    assert users.count() == users.select("migrated_user_id").distinct().count() > 0
    assert users.filter("user_mode <> 'e' OR is_migrated <> 1").count() == 0
    grants = u.grant_user_access(spark, sf_dir)
    assert {r.grant for r in grants.select("grant").distinct().collect()} == {"role", "operator", "block_menu", "revoked_menu"}
    revoked = {(r.role_id, r.menu_id) for r in grants.filter("grant = 'revoked_menu'").collect()}
    assert revoked and revoked <= {(u.REVOKED_ROLE, menu) for menu in u.REVOKED_MENUS}
