"""Cached model report results, which are too slow to recompute for every test."""

from functools import cache

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tipmeter.models.boosting import Booster

_grow, _grown = Booster._fit, {}


def _fit_cached(booster, df):
    row_hash = F.hash(*df.columns)
    settings = booster.stage, repr(booster.encoder), booster.size, booster.settings
    cache_key = (*settings, *df.agg(F.count("*"), F.sum(row_hash)).first())
    if cache_key not in _grown:
        _grown[cache_key] = _grow(booster, df)
    return _grown[cache_key]
