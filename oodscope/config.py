"""Shared constants, parameter grids and session settings.

The grids are those of the benchmark sweep this library evaluates: shaping
levels, detector hyper-parameters and default leaderboard filters.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Activation-shaping levels swept by ReAct (quantile), ASH and SCALE (percentile).
SHAPING_LEVELS = (0.85, 0.90, 0.95, 0.99)

# Nearest-neighbour counts of the deep-kNN detector.
DKNN_KS = (1, 10, 50, 100)

# GEN detector: exponent and numbers of largest probabilities.
GEN_GAMMA = 0.1
GEN_KS = (5, 50, 100)

# ODIN temperatures and perturbation sizes.
ODIN_TEMPERATURES = (1, 10, 100, 1000)
ODIN_EPSILONS = (0.0014, 0.0028)

# ViM explained-variance levels that choose the principal subspace.
VIM_PRINC_DIMS = (0.9, 0.95, 0.99)

# Perturbation sizes (eps > 0) of the Gaussian and Hopfield detectors.
PERTURB_EPS = {"mahalanobis": 0.002, "rmds": 0.0014, "she": 0.0014}

# Gram-matrix orders.
GRAM_ORDERS = (1, 2, 3, 4, 5)

# Default leaderboard filter: models, method labels, layer packs and search.
DEFAULT_FILTER = {
    "models": ["resnet18", "resnet50", "vitb16", "regnety16"],
    "method_labels": ["energy", "energy (react)", "energy (ash)", "msp", "dknn", "vim",
                      "mahalanobis", "gen (scale)"],
    "packs": ["none", "penultimate", "partial"],
    "search": "vim|react",
}

# Shaping flags in label order, with their display names.
SHAPING_FLAGS = (("use_react", "react"), ("use_ash", "ash"), ("use_scale", "scale"))

# Largest key filter (bytes) shipped to executors in one broadcast.
DEFAULT_MAX_STATE_BYTES = 256 * 1024 * 1024


def max_state_bytes(spark: SparkSession) -> int:
    """Byte limit for one broadcast key filter (`oodscope.maxStateBytes`)."""
    value = spark.conf.get("oodscope.maxStateBytes", None)
    return int(value) if value else DEFAULT_MAX_STATE_BYTES


def block_rows(spark: SparkSession) -> int | None:
    """Rows per block in blocked nearest-neighbour search (`oodscope.knnBlockRows`), if set."""
    value = spark.conf.get("oodscope.knnBlockRows", None)
    return int(value) if value else None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    A local session without one gets a fresh scratch folder; a cluster must
    name a shared folder, since executors cannot see a machine-local one.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path
    if sc.master.startswith("local"):
        import tempfile
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="oodscope-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint folder for one run of a job."""
    import uuid
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
