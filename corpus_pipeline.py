"""Documents to training sequences: the stages a corpus passes through, in order."""

from __future__ import annotations

from lendscope.llm.stages import STAGES, run

__all__ = ["STAGES", "run"]
