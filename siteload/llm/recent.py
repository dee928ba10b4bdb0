"""A memory of bounded size for what a worker computes again and again, such as the hashes of words."""

from __future__ import annotations

from collections.abc import Callable

MOST = 300_000


class Recent(dict):
    """Values that ``compute`` gives for keys, ``most`` at a time: a full memory is emptied, and fills again with what recurs."""

    def __init__(self, compute: Callable, most: int = MOST):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= self.most:
            self.clear()
        self[key] = value
        return value
