"""What a task remembers of the words it has met."""

from __future__ import annotations

REMEMBERED = 600_000
LONGEST = 80


class Memory(dict):
    """Results by word. A missing word is computed; the memory is emptied when it is full."""

    def __init__(self, compute, remembered: int = REMEMBERED):
        super().__init__()
        self.compute, self.remembered = compute, remembered

    def __missing__(self, word):
        value = self.compute(word)
        if len(word) <= LONGEST:
            if len(self) >= self.remembered:
                self.clear()
            self[word] = value
        return value
