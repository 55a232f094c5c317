"""Test the command-line interface."""

import pyarrow.parquet as pq
import pytest

from spendsift.cli import build_parser
from spendsift.jobs import JOBS


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(job.__name__ in help_text for job in JOBS)
