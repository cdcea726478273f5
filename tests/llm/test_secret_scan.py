"""Test secret detection. All credentials in this file are fake."""

import random
import re
import string

import numpy as np
import pytest
from hypothesis import settings
from tests.llm.corpus import (
    documents,
)
from tiergate.llm.secret_model import SecretModel
from tiergate.sources.tables import read_table

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
RANDOM_TOKEN = "q7ZxK2mVw9RtL4nBc8YdJ3hF"
IDENTIFIERS = (
    *(
        "getUserAccountBalance",
        "AbstractSingletonProxyFactoryBean",
        "MAXIMUM_RETRY_ATTEMPTS_2024",
    ),
    *(
        "internationalization",
        "Donaudampfschifffahrtsgesellschaft",
        "usr/local/share/fonts/truetype",
    ),
    *(
        "convert_utf8_to_latin1",
        "XMLHttpRequestUpload",
        "4000123412341234",
        "-" * 60,
        "z" * 40,
    ),
    *("the-quick-brown-fox-jumps-over-the-lazy-dog", "2025-12-31_backup_final"),
)


def find_baseline_spans(text):
    rules = (
        ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = (
    "Token",
    "api_key",
    "paſſword",
    "=",
    " : ",
    '"',
    "AKIA",
    "MADEUP00",
    "deadbeef",
    "é🎁",
    " ",
)


def test_model_scores_reflect_training_labels(spark):
    def train_model(*rows):
        return SecretModel.train(
            spark.createDataFrame(list(rows), "sample string, is_secret boolean")
        )

    alphabet = string.ascii_lowercase
    reversed_alphabet = string.ascii_lowercase[::-1]
    model = train_model(
        (alphabet, True),
        (reversed_alphabet, False),
        (None, True),
        ("é🎁", True),
        ("ba", None),
    )
    assert model.log_likelihood_ratio("defgh") > 0 > model.log_likelihood_ratio("hgfed")
    assert train_model((alphabet, True)).log_likelihood_ratio("defgh") == 0
    assert train_model().log_likelihood_ratio("defgh") == 0
