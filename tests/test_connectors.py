from hourglass.sources import connectors


def test_iceberg_catalog_settings():
    # Catalog address and credentials are made up for the test.
    conf = connectors.iceberg_catalog("lake", "jdbc:postgresql://db:5432/catalog", "s3a://bucket/warehouse", "u", "p")
    assert conf["spark.sql.catalog.lake"] == "org.apache.iceberg.spark.SparkCatalog"
    assert conf["spark.sql.catalog.lake.uri"].startswith("jdbc:")
    assert conf["spark.sql.catalog.lake.jdbc.user"] == "u"


def test_s3a_and_kafka_settings():
    conf = connectors.s3a("http://store:9000", "key", "secret")  # made-up endpoint and credentials for the test
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert connectors.kafka_sink_options("broker:9092", "readings") == {
        "kafka.bootstrap.servers": "broker:9092", "topic": "readings"}
