"""What a process keeps after it has handled Arrow batches."""

import os
import subprocess
import sys

import pytest

HANDLES_BATCHES = """
import re
import pyarrow as pa
from partnerlake.llm.worker_memory import return_freed_memory

def held():
    return int(re.search(r"Pss_Anon:\\s+(\\d+)", open("/proc/self/smaps_rollup").read())[1]) / 1e3

texts = [str(i) * 200 for i in range(10_000)]
pa.array(texts)
return_freed_memory()
before = held()
batches = [pa.array(texts) for _ in range(8)]
del batches
return_freed_memory()
print(held() - before)
"""


@pytest.mark.skipif(not os.path.exists("/proc/self/smaps_rollup"), reason="the system doesn't tell a process's memory")
def test_arrow_gives_its_memory_back():
    root = os.path.join(os.path.dirname(__file__), "..", "..")
    done = subprocess.run([sys.executable, "-c", HANDLES_BATCHES], cwd=root, capture_output=True, text=True, check=True)
    assert float(done.stdout) < 10


TRAINS = """
import resource
import numpy as np
from partnerlake.llm.toxicity import train

def peak():
    return resource.getrusage(resource.RUSAGE_SELF).ru_maxrss / 1e3

random = np.random.default_rng(1)
texts = [np.unique(random.zipf(1.3, 900).clip(0, 4e9).astype(np.uint32)) for _ in range(9000)]
before = peak()
train(texts[:3000], texts[3000:], 0.1)
print(peak() - before)
"""


@pytest.mark.skipif(not sys.platform.startswith("linux"), reason="other systems count the peak in other units")
def test_training_does_not_copy_the_features_of_all_texts():
    root = os.path.join(os.path.dirname(__file__), "..", "..")
    done = subprocess.run([sys.executable, "-c", TRAINS], cwd=root, capture_output=True, text=True, check=True)
    assert float(done.stdout) < 40
