"""Entry point for `python -m pulsefold`."""

from pulsefold.cli import main

if __name__ == "__main__":
    main()
