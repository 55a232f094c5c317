"""Default NumPy to one thread to avoid CPU contention with Spark, since tests run on a single machine."""

import os

os.environ.setdefault("OMP_NUM_THREADS", "1")
