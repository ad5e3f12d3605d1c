from thermotill.cli import main

main()
