"""A bounded memory of results that Python workers compute again and again."""

from __future__ import annotations

# Keys longer than this are computed each time, so that long ones do not fill the memory.
_LONG = 64


class Memo(dict):
    """A dictionary that fills itself by calling ``make``, with at most ``limit`` entries.

    Half of the entries are older: when the newer half is full it takes their place,
    and an older one that is asked for again joins the newer ones. Common keys stay.
    """

    def __init__(self, make, limit: int):
        super().__init__()
        self._make, self._half, self._older = make, limit // 2, {}

    def __missing__(self, key):
        value = self._older.get(key)
        if value is None:
            value = self._make(key)
            if len(key) > _LONG:
                return value
        if len(self) >= self._half:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value
