"""Graph analysis of visitor referrals between the network's pages and hosts."""
