"""Database connections: URLs, drivers and option handling (no database is contacted)."""

import pytest

from lessonlens.sources.database import Connection, dialect_info


def test_urls_per_dialect():
    assert Connection("MySQL", "school", host="db").jdbc_url() == "jdbc:mysql://db:3306/school"
    assert Connection("sqlserver", "rpt", host="h", port=1500).jdbc_url() == \
        "jdbc:sqlserver://h:1500;databaseName=rpt"
    assert Connection("hive", "warehouse", host="hs2").jdbc_url() == "jdbc:hive2://hs2:10000/warehouse"


def test_unknown_dialect_is_rejected():
    with pytest.raises(ValueError):
        dialect_info("oracle")
    with pytest.raises(ValueError):
        Connection("postgres", "x").jdbc_url()


def test_credentials_come_from_the_caller():
    # Made-up credentials for the test.
    props = Connection("mysql", "x", user="reader", password="not-a-secret").properties()
    assert props == {"driver": "com.mysql.cj.jdbc.Driver", "user": "reader", "password": "not-a-secret"}
    assert "user" not in Connection("mysql", "x").properties()


def test_raw_url_is_used_as_given():
    conn = Connection("mysql", url="jdbc:mysql://replica:3307/school?useSSL=true")
    assert conn.jdbc_url() == "jdbc:mysql://replica:3307/school?useSSL=true"
