"""Tests for the live job using fake Kafka and Elasticsearch connectors.

The fakes accept the real connectors' options but never connect to a server. All hosts and payloads
are synthetic.
"""

import pickle
from collections import Counter
from pathlib import Path

from pyspark.sql import datasource

from fleetlake.plans.timesheets import TOTALS_SCHEMA
from fleetlake.schemas import DRIVERS_SCHEMA
from fleetlake.sources.documents import ElasticsearchIndexStore
from fleetlake.sources.messages import read_topics
from fleetlake.streaming.live import DETAILS_INDEX, LiveViolationJob, Lookups
from tests.rows import NOON, count_row_occurrences, make_driver, frame


def make_fake_queue_class(payloads):
    class Reader(datasource.SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            end = {"next": len(payloads)}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            offsets = range(start["next"], end["next"])
            return iter(
                [
                    (b"unit", payloads[offset], "trucks", 0, offset, NOON)
                    for offset in offsets
                ]
            )

    class Queue(datasource.DataSource):
        def schema(self):
            metadata_ddl = "topic string, partition int, offset long"
            return f"key binary, value binary, {metadata_ddl}, timestamp timestamp"

        def simpleStreamReader(self, schema):
            subscription = (
                self.options["kafka.bootstrap.servers"],
                self.options["subscribe"],
            )
            return {("queue.invalid:9092", "trucks"): Reader()}[subscription]

    return Queue


def make_fake_search_engine_class(root_dir):
    def get_index_path(options):
        return Path(root_dir, options["es.nodes"], options["path"])

    class Writer(datasource.DataSourceWriter):
        def __init__(self, options):
            self.index = get_index_path(options)
            self.id_field = options["es.mapping.id"]

        def write(self, documents):
            self.index.mkdir(parents=True, exist_ok=True)
            for document in documents:
                (self.index / document[self.id_field]).write_bytes(
                    pickle.dumps(document)
                )
            return datasource.WriterCommitMessage()

    class Reader(datasource.DataSourceReader):
        def __init__(self, options):
            self.index = get_index_path(options)

        def read(self, partition):
            return (pickle.loads(path.read_bytes()) for path in self.index.iterdir())

    class SearchEngine(datasource.DataSource):
        def writer(self, schema, overwrite):
            return Writer(self.options)

        def reader(self, schema):
            return Reader(self.options)

    return SearchEngine


def test_reindexing_batch_does_not_duplicate_documents(spark, tmp_path):
    session = spark.newSession()
    overspeed_prefix = b"7,3,Overspeed,-91.5,39.25,Route 7,2024-03-20 08:00:00,"
    session.dataSource.register(
        make_fake_queue_class([overspeed_prefix + b"3", None, overspeed_prefix + b"4"])
    )
    session.dataSource.register(make_fake_search_engine_class(str(tmp_path)))
    lookups = Lookups(
        drivers=lambda: frame(session, DRIVERS_SCHEMA, [make_driver(7)]),
        totals=lambda: frame(session, TOTALS_SCHEMA, [(7, 40, 2000)]),
    )
    index_store = ElasticsearchIndexStore("search.invalid", connector="SearchEngine")

    for attempt in ("first", "second"):
        job = LiveViolationJob(session, str(tmp_path / attempt), lookups, index_store)
        messages_df = read_topics(
            session, "queue.invalid:9092", ["trucks"], connector="Queue"
        )
        job.start(messages_df, interval=None).awaitTermination()

    document_paths = (tmp_path / "search.invalid").glob("*/*")
    assert Counter(path.parent.name for path in document_paths) == {
        "violation-counts": 1,
        "violation-details": 1,
        "violation-locations": 2,
    }
    assert count_row_occurrences(job.result(), "index_name", "event_count") == Counter(
        [("counts", 2), ("details", 2), ("locations", 1)]
    )
    assert count_row_occurrences(job.merged(DETAILS_INDEX), "current_miles") == Counter(
        [7]
    )
