"""Job state persisted between runs, as one small JSON file per key."""

import json
from collections.abc import Callable
from typing import Any

from touchline.files import HadoopDirectory


class StateStore:
    """A key-value store. A partially written file reads as None, which all callers treat as the safe default.

    ``check_writer`` raises if the caller is no longer allowed to write to the warehouse.
    """

    def __init__(self, root: HadoopDirectory, check_writer: Callable[[], None]):
        self._root = root
        self.check_writer = check_writer

    def get(self, key: str) -> Any:
        try:
            return json.loads(self._root.read(f"_state/{key}"))
        except json.JSONDecodeError:
            return None

    def set(self, key: str, value: Any) -> None:
        self.check_writer()
        self._root.write(f"_state/{key}", json.dumps(value))

    def clear(self, key: str) -> None:
        if self._root.exists(f"_state/{key}"):
            self.set(key, None)

    def names(self, group: str) -> list[str]:
        """List the keys ever set under ``group``, including cleared ones."""
        return sorted(self._root.modified_times(f"_state/{group}"))
