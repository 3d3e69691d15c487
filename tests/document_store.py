"""A stand-in for the document service, made for the tests, which keeps what it is sent in a folder."""

from __future__ import annotations

import json
import os
from collections.abc import Mapping

import xxhash


class FolderDocumentStore:
    """A document store in a shared folder, answering like the document service.

    ``send`` keeps the bytes under the idempotency key and answers
    ``{"responseObject": [{"fileName": ..., "docId": ...}]}``; sending the same
    key again returns the first answer without storing a second copy.
    """

    def __init__(self, root: str):
        self.root = root

    def doc_id(self, key: str) -> int:
        return xxhash.xxh64_intdigest(key) & 0x3FFFFFFFFFFFFFFF

    def send(self, key: str, file_name: str, content: bytes, fields: Mapping[str, object]) -> str:
        folder = os.path.join(self.root, key)
        reply_path = os.path.join(folder, "reply.json")
        if os.path.exists(reply_path):
            with open(reply_path, encoding="utf-8") as fh:
                return fh.read()
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, "content"), "wb") as fh:
            fh.write(content)
        reply = json.dumps({"responseObject": [{"fileName": file_name, "docId": self.doc_id(key)}],
                            "fields": {k: (None if v is None else str(v)) for k, v in fields.items()}})
        with open(reply_path + ".tmp", "w", encoding="utf-8") as fh:
            fh.write(reply)
        os.replace(reply_path + ".tmp", reply_path)
        return reply

    def stored_keys(self) -> list[str]:
        if not os.path.isdir(self.root):
            return []
        return sorted(k for k in os.listdir(self.root) if os.path.exists(os.path.join(self.root, k, "reply.json")))
