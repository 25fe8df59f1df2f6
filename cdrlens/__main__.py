import sys

from cdrlens.cli import main

sys.exit(main())
