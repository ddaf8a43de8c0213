import sys

from stockcast.cli import main

sys.exit(main())
