"""Session settings for the external systems the jobs can run against.

These return plain option dictionaries; nothing is contacted until a job
reads or writes.  Credentials come from the caller (for example read from
the environment by the deployment), never from this module.
"""

from __future__ import annotations


def iceberg_catalog(name: str, uri: str, warehouse: str, user: str | None = None,
                    password: str | None = None) -> dict[str, str]:
    """Settings for a JDBC-backed Iceberg catalog (needs the Iceberg Spark runtime jar).

    With such a catalog the statistics table can use ``days(window_start)``
    partitioning and a transactional ``MERGE INTO`` instead of partition
    overwrites.
    """
    prefix = f"spark.sql.catalog.{name}"
    conf = {
        "spark.sql.extensions": "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions",
        prefix: "org.apache.iceberg.spark.SparkCatalog",
        f"{prefix}.catalog-impl": "org.apache.iceberg.jdbc.JdbcCatalog",
        f"{prefix}.uri": uri,
        f"{prefix}.warehouse": warehouse,
    }
    if user is not None:
        conf[f"{prefix}.jdbc.user"] = user
    if password is not None:
        conf[f"{prefix}.jdbc.password"] = password
    return conf


def s3a(endpoint: str, access_key: str, secret_key: str, path_style: bool = True) -> dict[str, str]:
    """Hadoop S3A settings for an S3-compatible object store (path-style addressing by default)."""
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }


def kafka_sink_options(servers: str, topic: str) -> dict[str, str]:
    """Options for ``df.write.format("kafka")`` / ``writeStream.format("kafka")`` of keyed messages."""
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def apply(builder, conf: dict[str, str]):
    """Apply settings to a ``SparkSession.Builder``."""
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder
