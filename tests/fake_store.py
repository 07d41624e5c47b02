"""A stand-in store client for writer tests.

It appends every accepted item as a JSON line to a file and rejects each
item whose id or key ends in '7' the first time it is seen (made-up
rejections, to exercise retries).
"""

from __future__ import annotations

import json
import os


class FileStore:
    def __init__(self, folder: str):
        self.folder = folder
        self.log = open(os.path.join(folder, f"accepted-{os.getpid()}-{id(self)}.jsonl"), "a")

    def _send(self, items):
        rejected = []
        for item in items:
            ident = str(item.get("id") or item.get("key"))
            marker = os.path.join(self.folder, "seen-" + ident.replace("/", "_"))
            if ident.endswith("7") and not os.path.exists(marker):
                open(marker, "w").close()
                rejected.append(item)
                continue
            self.log.write(json.dumps(item, default=str, sort_keys=True) + "\n")
        self.log.flush()
        return rejected

    bulk = _send
    apply = _send

    def close(self):
        self.log.close()


class Factory:
    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self):
        return FileStore(self.folder)


def accepted(folder: str) -> list[dict]:
    out = []
    for name in os.listdir(folder):
        if name.startswith("accepted-"):
            with open(os.path.join(folder, name)) as f:
                out.extend(json.loads(line) for line in f)
    return out
