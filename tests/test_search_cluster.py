"""Test delivery to a search cluster. The credentials and the corrupt payload are synthetic."""

import io
import json
from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from gaugeflow.plans.search.bulk import send_documents
from gaugeflow.sources.logs import FolderLog
from gaugeflow.sources.quarantine import quarantine_table
from gaugeflow.sources.search_cluster import SearchCluster
from gaugeflow.sources.snapshot import INDEX_DOC_SCHEMA
from gaugeflow.streaming.control import StreamOptions, await_all
from gaugeflow.streaming.ingest import start_cluster_writer
from tests.fake_cluster import FakeCluster
from tests.support import (
    NAN,
    assert_rows_equal,
    at,
    append_to_log,
    dies_publishing,
    make_df,
    log_records,
    reading_payload,
)


@pytest.fixture
def cluster(tmp_path):
    return FakeCluster(str(tmp_path), connections=2, attempts=2, first_pause_seconds=0)


def test_outages_and_replays_do_not_lose_or_duplicate_documents(
    spark, tmp_path, cluster
):
    log = FolderLog(str(tmp_path / "log"))
    quarantine = quarantine_table(spark, f"{tmp_path}/bad")
    valid_payloads = [reading_payload("a", at(), "v", 1)] * 7 + [
        reading_payload("a", at(), "busy", 2)
    ]
    payloads = [*valid_payloads, reading_payload("a", at(), "v", NAN), b"\xff cut"]
    append_to_log(log, log_records((at(), payload) for payload in payloads))

    def run_writer():
        options = StreamOptions.backlog(str(tmp_path / "checkpoint"))
        await_all(
            start_cluster_writer(spark, log, cluster, quarantine, options, flush_size=2)
        )

    (tmp_path / "down").touch()
    with pytest.raises(StreamingQueryException, match="documents untaken"):
        run_writer()
    (tmp_path / "down").unlink()
    with dies_publishing(quarantine):
        run_writer()
    run_writer()

    assert cluster.documents() == sorted(
        ("iot-data-2026_01_01", json.dumps(payload)) for payload in valid_payloads
    )
    assert max(cluster.request_sizes()) == 2
    reasons_df = quarantine.read().select("log_offset", "reason")
    assert_rows_equal(reasons_df, [(9, "mapper_parsing_exception"), (10, "malformed")])


def test_readings_with_same_offset_are_indexed_separately(spark, cluster):
    documents = [
        (5, "day", json.dumps(reading_payload("a", at(), name, 1)))
        for name in ("v", "v", "w")
    ]
    rejected_df = send_documents(make_df(spark, documents, INDEX_DOC_SCHEMA), cluster)
    assert rejected_df.count() == 0
    assert cluster.documents() == [row[1:] for row in documents]


def test_index_template_is_installed_only_once(tmp_path, cluster):
    cluster.install_template("plant", shards=3)
    cluster.install_template("plant")
    template = json.loads((tmp_path / "template").read_text())
    assert template["index_patterns"] == ["plant-*"]
    assert (template["priority"], template["version"]) == (1, 1)
    assert template["template"]["settings"] == {"number_of_shards": 3}
    assert (
        template["template"]["mappings"]["properties"]["string_val"]["null_value"]
        == "null"
    )


def test_requests_use_basic_auth_only_when_credentials_are_set():
    anonymous_cluster = SearchCluster("https://search.example:9200/")
    with patch("gaugeflow.sources.search_cluster.urlopen") as mock_urlopen:
        for cluster in (
            anonymous_cluster,
            replace(anonymous_cluster, user="u", password="p"),
        ):
            mock_urlopen.return_value = io.BytesIO(
                b'{"items": [{"index": {"status": 201}}]}'
            )
            assert cluster.index(["{}\n{}\n"]) == [None]
    anonymous_request, authenticated_request = (
        call.args[0] for call in mock_urlopen.call_args_list
    )
    assert (anonymous_request.method, anonymous_request.full_url) == (
        "POST",
        "https://search.example:9200/_bulk",
    )
    assert (anonymous_request.data, anonymous_request.get_header("Authorization")) == (
        b"{}\n{}\n",
        None,
    )
    assert authenticated_request.get_header("Authorization") == "Basic dTpw"
