import sys

from tradelens.cli import main

sys.exit(main())
