"""Every module imports without a running Spark session."""

from __future__ import annotations

import subprocess
import sys


def test_modules_import_without_a_session():
    modules = [
        "premium_recon.plans.cleaning", "premium_recon.plans.vision", "premium_recon.plans.medical",
        "premium_recon.plans.life", "premium_recon.plans.checks", "premium_recon.plans.monthly",
        "premium_recon.plans.reference_sql", "premium_recon.streaming.ingest",
    ]
    code = "import importlib\n" + "".join(f"importlib.import_module('{m}')\n" for m in modules)
    result = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=120)
    assert result.returncode == 0, result.stderr
