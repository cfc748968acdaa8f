import os
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
HERE = os.path.dirname(os.path.abspath(__file__))
for path in (ROOT, HERE):
    if path not in sys.path:
        sys.path.insert(0, path)

from fixtures import data_root, duck, sf_dir, spark

__all__ = ["data_root", "duck", "sf_dir", "spark"]
