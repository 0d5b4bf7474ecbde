"""Tests for suggesting, writing, loading and merging weights."""

import json
from pathlib import Path

import pytest

from pillarcard.errors import InputError
from pillarcard.operators.weights import flatten
from pillarcard.plans.suggest import suggest_weights
from tests.samples import make_measurements_df

DRAFT = '[{"Pilar": "P", "Indicadores": [{"Requisitos": [{"Requisito": "R", "Peso Requisito %": 25}]}]}]'
DRAFT_ROW = (1, 1, 1, "P", 0, None, 0, "R", 25)


def test_rejects_pillar_count_below_one(spark, output):
    with pytest.raises(InputError, match="at least 1"):
        suggest_weights(spark, make_measurements_df(spark, {}), output, pillar_count=0)
