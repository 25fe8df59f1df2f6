import importlib
import pkgutil

import cdrlens


def test_every_module_imports():
    names = [m.name for m in pkgutil.walk_packages(cdrlens.__path__, "cdrlens.") if not m.name.endswith("__main__")]
    assert len(names) > 15
    for name in names:
        importlib.import_module(name)
