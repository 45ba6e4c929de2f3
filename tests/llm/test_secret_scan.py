"""Linked parts of credentials in text of other scripts."""

from __future__ import annotations

import pytest

from revgov.llm.secret_scan import find_secrets


@pytest.mark.parametrize("letter", ["x", "я", "字"])
def test_scope_counts_characters(letter):
    # Made-up account and key.
    account, key = "login: someone", "Ab3" * 14
    parts = lambda gap: [span[2] for span in find_secrets(f"{letter} {account} {letter * gap} {key}")]
    assert parts(290) == ["account", "key"]
    assert parts(310) == []
