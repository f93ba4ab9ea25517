"""Sink wiring that needs no external service."""

from __future__ import annotations

from tripmart.sinks.jdbc import JdbcTarget, append_jdbc


class _Writer:
    def __init__(self, log):
        self.log = log

    def mode(self, m):
        self.log.append(("mode", m))
        return self

    def jdbc(self, url, table, properties):
        self.log.append(("jdbc", url, table, dict(properties)))


class _Frame:
    """Stands in for a DataFrame and records how it is written."""

    def __init__(self, log):
        self.log = log

    def coalesce(self, n):
        self.log.append(("coalesce", n))
        return self

    @property
    def write(self):
        return _Writer(self.log)


def test_jdbc_append_passes_settings_and_appends():
    log = []
    # Connection settings made up for the test.
    target = JdbcTarget(url="jdbc:mysql://db.example:3306/mart", table="mart.daily", user="u", password="p",
                        driver="com.mysql.cj.jdbc.Driver", properties={"ssl": "true"}, num_partitions=4)
    append_jdbc(_Frame(log), target)
    assert log[0] == ("coalesce", 4) and log[1] == ("mode", "append")
    _, url, table, props = log[2]
    assert (url, table) == ("jdbc:mysql://db.example:3306/mart", "mart.daily")
    assert props == {"ssl": "true", "user": "u", "password": "p", "driver": "com.mysql.cj.jdbc.Driver",
                     "batchsize": "10000"}
