"""Reading physical plans in tests through the public ``explain`` output."""

from __future__ import annotations

import contextlib
import io


def plan_text(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def plan_tree(df) -> str:
    """The operator tree of the formatted plan (without the per-node details)."""
    return plan_text(df).split("\n\n")[0]
