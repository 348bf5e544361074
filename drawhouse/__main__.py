import sys

from drawhouse.cli import main

sys.exit(main())
