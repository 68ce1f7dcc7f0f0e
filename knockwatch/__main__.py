from knockwatch.cli import main

main()
