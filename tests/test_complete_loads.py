"""Loads that must lose nothing, or stop. All archives are made up for the tests."""

from __future__ import annotations

import csv
import io
import os
import random
import zipfile

import pytest
from celltally.sources import archives as arc
from tests.test_sources import archive_frame, zip_bytes


def test_empty_archive_fails(spark):
    frame = archive_frame(spark, [("landing/estacoes/s.zip", zip_bytes([]))])
    with pytest.raises(Exception, match="no member"):
        arc.zip_member_select(frame).collect()
