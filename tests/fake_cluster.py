"""A fake search cluster HTTP API that stores the data it receives in a local directory."""

import json
import sys
import uuid
from pathlib import Path
from urllib.error import HTTPError

from pyspark import cloudpickle

from gaugeflow.sources.search_cluster import SearchCluster

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeCluster(SearchCluster):
    """A file-backed search cluster whose ``url`` is a directory path.

    Rejects NaN values (400) and throttles the first write of each document whose variable is
    'busy' (429).
    """

    def request(self, method, path, body=None):
        storage_dir = Path(self.url)
        if path != "_bulk":
            if method == "PUT":
                (storage_dir / "template").write_text(body)
            if not (storage_dir / "template").exists():
                raise HTTPError(path, 404, "Not Found", {}, None)
            return {}
        if (storage_dir / "down").exists():
            raise ConnectionRefusedError
        lines = body.split("\n")[:-1]
        (storage_dir / f"request-{uuid.uuid4().hex}").write_text(str(len(lines) // 2))
        return {
            "items": [
                {"index": self._take(*pair)} for pair in zip(lines[::2], lines[1::2])
            ]
        }

    def documents(self):
        """Return sorted (index name, document) pairs, one per document ID."""
        document_paths = Path(self.url).glob("document *")
        return sorted(
            (path.name.split()[1], path.read_text()) for path in document_paths
        )

    def request_sizes(self):
        return [int(path.read_text()) for path in Path(self.url).glob("request-*")]

    def _take(self, action, source):
        metadata = json.loads(action)["index"]
        throttle_marker = Path(self.url, f"turned away {metadata['_id']}")
        if json.loads(source).get("double_val") == "NaN":
            return {"status": 400, "error": {"type": "mapper_parsing_exception"}}
        if json.loads(source)["variable_id"] == "busy" and not throttle_marker.exists():
            throttle_marker.touch()
            return {"status": 429, "error": {"type": "rejected_execution_exception"}}
        Path(self.url, f"document {metadata['_index']} {metadata['_id']}").write_text(
            source
        )
        return {"status": 201}
