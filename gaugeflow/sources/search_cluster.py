"""Client for indexing documents through the OpenSearch and Elasticsearch bulk API."""

import base64
import json
import ssl
import time
from collections.abc import Sequence
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from typing import Any
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

from gaugeflow.messages.documents import NULL_TERM

# Index mappings for the five document fields, matching ``with_search_fields``.
FIELD_MAPPINGS = {
    "device_id": {"type": "keyword"},
    "event_time": {"type": "date", "format": "strict_date_optional_time||epoch_millis"},
    "variable_id": {"type": "keyword"},
    "string_val": {"type": "keyword", "null_value": NULL_TERM},
    "double_val": {"type": "double"},
}
TEMPLATE_VERSION = 1

# Status returned when a document is rejected for invalid content. Not retryable.
REJECTED_STATUS = HTTPStatus.BAD_REQUEST


class ClusterUnavailableError(RuntimeError):
    """Some documents were still not indexed after all attempts. They are safe to retry."""


@dataclass(frozen=True)
class SearchCluster:
    """Client for the cluster at ``url``. At most ``connections`` tasks write to it concurrently.

    ``ca_certificates`` is PEM text, for clusters whose certificate isn't signed by a public CA.
    """

    url: str
    user: str | None = None
    password: str = field(default="", repr=False)
    ca_certificates: str | None = field(default=None, repr=False)
    connections: int = 16
    attempts: int = 8
    first_pause_seconds: float = 0.5
    timeout_seconds: float = 60.0

    def install_template(self, prefix: str, shards: int = 1, priority: int = 1) -> None:
        """Create the index template for the daily indexes, unless one with that name exists."""
        path = f"_index_template/{quote(prefix)}"
        try:
            self.request("GET", path)
        except HTTPError as error:
            if error.code != HTTPStatus.NOT_FOUND:
                raise
            index_config = {
                "settings": {"number_of_shards": shards},
                "mappings": {"properties": FIELD_MAPPINGS},
            }
            template = {
                "index_patterns": [f"{prefix}-*"],
                "template": index_config,
                "priority": priority,
                "version": TEMPLATE_VERSION,
            }
            self.request("PUT", path, json.dumps(template))

    def index(self, entries: Sequence[str]) -> list[str | None]:
        """Bulk index entries with explicit ids. Return each entry's error type if rejected, else None.

        Failures other than content rejections are retried with exponential backoff.
        """
        rejection_types: list[str | None] = [None] * len(entries)
        pending, last_error = list(range(len(entries))), None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            try:
                items = self.request(
                    "POST", "_bulk", "".join(entries[i] for i in pending)
                )["items"]
            except (OSError, HTTPException) as error:
                last_error = error
                continue
            responses, pending = zip(pending, items, strict=True), []
            for position, item in responses:
                result = item["index"]
                if result["status"] == REJECTED_STATUS:
                    rejection_types[position] = result["error"]["type"]
                elif "error" in result:
                    last_error = result["error"]
                    pending.append(position)
            if not pending:
                return rejection_types
        raise ClusterUnavailableError(
            f"{self.url} left {len(pending)} documents untaken: {last_error}"
        )

    def request(self, method: str, path: str, body: str | None = None) -> Any:
        """Send a single HTTP request and return the parsed JSON response."""
        headers = {"Content-Type": "application/json"}
        if self.user:
            credentials = base64.b64encode(
                f"{self.user}:{self.password}".encode()
            ).decode()
            headers["Authorization"] = f"Basic {credentials}"
        url = f"{self.url.rstrip('/')}/{path}"
        payload = body and body.encode()
        http_request = Request(url, payload, headers, method=method)
        ssl_context = self.ca_certificates and ssl.create_default_context(
            cadata=self.ca_certificates
        )
        with urlopen(
            http_request, timeout=self.timeout_seconds, context=ssl_context
        ) as response:
            return json.load(response)
