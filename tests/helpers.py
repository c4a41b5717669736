"""Test helpers: table folders and pandas copies of input tables."""

from __future__ import annotations

import os

import pandas as pd


def folder(data_root: str, name: str = "sf0.01") -> str:
    return os.path.join(data_root, name)


def pandas_table(data_root: str, table: str, name: str = "sf0.01") -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder(data_root, name), f"{table}.parquet"))
