"""Append a DataFrame to a relational table over JDBC.

Connection settings are parameters; credentials never live in code. The write appends, so
running a load twice stores its rows twice. Each task opens its own connection and inserts in
batches; ``num_partitions`` caps concurrent connections to the database. A task that is retried
after a lost executor inserts its rows again; a key on the target's group columns turns such a
repeat into a failed insert instead of a silent extra row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass
class JdbcTarget:
    url: str
    table: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    properties: dict[str, str] = field(default_factory=dict)
    num_partitions: int | None = None
    batch_size: int = 10_000

    def connection_properties(self) -> dict[str, str]:
        props = dict(self.properties)
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        if self.driver is not None:
            props["driver"] = self.driver
        props["batchsize"] = str(self.batch_size)
        return props


def append_jdbc(df: DataFrame, target: JdbcTarget) -> None:
    """Append ``df`` to ``target.table``."""
    out = df.coalesce(target.num_partitions) if target.num_partitions else df
    out.write.mode("append").jdbc(target.url, target.table, properties=target.connection_properties())
